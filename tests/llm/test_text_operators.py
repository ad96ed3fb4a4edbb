"""Corpus operators on texts against plain Python versions, on small made-up rows."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocklane.llm.bpe import decode_tokens, encode_texts
from stocklane.llm.decontamination import benchmark_overlap, remove_contaminated
from stocklane.llm.licenses import scan_licenses
from stocklane.llm.near_duplicates import drop_near_duplicates, near_duplicates
from stocklane.llm.toxicity import fit_severity, grade_severity, remove_toxic
from stocklane.llm.words import text_slices, word_hashes


def words(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", folded)


def texts(spark, rows):
    """Documents with a column that clashes with many results."""
    found = spark.createDataFrame([(k, t, "x") for k, t in enumerate(rows)], "doc_id long, text string, tokens string")
    return found.withColumns({c: F.lit("x") for c in ("N_WORDS", "severity", "license", "kept", "spans")}).repartition(3)


def test_tokens_equal_the_tokenizers_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, pick = Tokenizer.from_file(path), random.Random(3)
    letters = "ab the  \n\t'ls.,-=<|>1290éßñ漢€😀\u200d\u3000"
    rows = ["".join(pick.choice(letters) for _ in range(pick.randint(1, 50))) for _ in range(400)]
    rows += ["a" * 500, "-" * 300, "x<|endoftext|> y", "", None, "one two " * 20_000, " a", "a ", "\r\n\n z"]
    encoded = encode_texts(texts(spark, rows), path)
    found = {r["doc_id"]: r for r in decode_tokens(encoded.drop("text"), path).collect()}
    for k, row in enumerate(rows):
        wanted = library.encode(row or "", add_special_tokens=False).ids
        assert np.frombuffer(found[k]["tokens"], dtype="<u4").tolist() == wanted
        assert found[k]["n_tokens"] == len(wanted)
        assert found[k]["text"] == library.decode(wanted, skip_special_tokens=False)
    assert encode_texts(texts(spark, [""]).limit(0), path).count() == 0


@pytest.mark.parametrize("block_words", [10, 1 << 20])
def test_overlap_equals_brute_force(spark, block_words):
    pick, names = random.Random(5), "a b c d é E F 1 22".split()
    items = [" ".join(pick.choices(names[:3], k=pick.randint(0, 9))) for _ in range(12)] + [None]
    rows = [" ".join(pick.choices(names, k=pick.randint(0, 60))) for _ in range(60)] + [None, "", "a " * 30_000]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r["doc_id"]: r for r in benchmark_overlap(texts(spark, rows), benchmark, window=4, block_words=block_words).collect()}
    for k, row in enumerate(rows):
        own, hit, of = words(row), set(), set()
        for number, item in enumerate(map(words, items)):
            width = min(4, len(item))
            windows = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} if width else set()
            for i in range(len(own) - width + 1):
                if tuple(own[i : i + width]) in windows:
                    hit.update(range(i, i + width))
                    of.add(str(number))
        got = found[k]
        assert (got["n_words"], got["n_hit"], got["items"]) == (len(own), len(hit), sorted(of))
        assert got["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_contaminated_documents_go_and_columns_stay(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    rows = texts(spark, [f"before {passage} after", "clean text", None])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = remove_contaminated(rows, benchmark)
    assert kept.columns == rows.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]
    assert remove_contaminated(rows, benchmark.limit(0)).count() == 3


def near_rows():
    pick, names = random.Random(7), [f"w{k}" for k in range(300)]
    rows = []
    for size in (3, 5, 8, 40, 40, 120, 300):
        base = pick.choices(names, k=size)
        for _ in range(12):
            text = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 4])):
                text[pick.randrange(size)] = pick.choice(names)
            rows.append(" ".join(text))
    return [*rows, None, "", " .", "one", "One"]


@pytest.mark.parametrize("block_words", [1000, 1 << 18])
def test_near_duplicates_equal_brute_force(spark, block_words):
    rows = near_rows()
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(r)) else set() for r in rows]
    near = [[k for k, b in enumerate(sets) if a and b and k != i and len(a & b) >= 0.8 * len(a | b) - 1e-12] for i, a in enumerate(sets)]
    least = list(range(len(rows)))
    for _ in rows:
        least = [min([least[i], *(least[k] for k in near[i])]) for i in range(len(rows))]
    found = {r["doc_id"]: r for r in near_duplicates(texts(spark, rows), block_words=block_words).collect()}
    for i in range(len(rows)):
        assert (found[i]["n_links"], found[i]["class_id"], found[i]["kept"]) == (len(near[i]), least[i], least[i] == i)


def test_one_of_each_class_stays(spark):
    rows = texts(spark, ["a b c d e f", "A b c d e f!", None, "", "other words"])
    keyless = rows.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    kept = drop_near_duplicates(rows.unionByName(keyless))
    assert sorted(r["doc_id"] or -1 for r in kept.where("doc_id is null or doc_id > 0").collect()) == [-1, 2, 3, 4]
    assert near_duplicates(rows.limit(0)).count() == 0


def test_severity_on_held_out_texts(spark):
    """The insults and the texts around them are made up."""
    pick, plain, rude = random.Random(11), [f"w{k}" for k in range(200)], [f"rude{k}" for k in range(6)]
    rows, labels = [], []
    for k in range(800):
        toxic = k % 4 == 0
        rows.append(" ".join(pick.sample(plain, 20) + (pick.sample(rude, pick.randint(1, 5)) if toxic else [])))
        labels.append((k, int(toxic)))
    documents = texts(spark, [*rows, None, ""])
    model = fit_severity(documents, spark.createDataFrame([*labels[:400], (None, 1), (3, None)], "doc_id long, toxic int"))
    found = {r["doc_id"]: r for r in grade_severity(documents, model).collect()}
    right = sum(found[k]["toxic"] == bool(toxic) for k, toxic in labels[400:])
    assert right >= 396
    one, many = ([found[k]["severity"] for k in range(400, 800, 4) if test(rows[k].count("rude"))] for test in (lambda n: n == 1, lambda n: n == 5))
    assert max(one) < min(many)
    assert not found[800]["toxic"] and not found[801]["toxic"]
    assert remove_toxic(documents, model).columns == documents.columns
    empty = fit_severity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert grade_severity(documents, empty).where("toxic").count() == 0


def test_licenses_come_from_notices_and_folders(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/readme.md", "text\nLicensed under the Apache License, Version 2.0.\nmore"),
        (3, "a/x.py", "no notice"),
        (4, "a/b/c/y.py", None),
        (5, "z.py", "a driving licence is needed"),
        (6, None, ""),
    ]
    files = spark.createDataFrame(rows, "file_id long, path string, text string")
    found = {r["file_id"]: (r["license"], r["origin"]) for r in scan_licenses(files).collect()}
    assert found == {1: ("MIT", "notice"), 2: ("Apache-2.0", "notice"), 3: ("MIT", "folder"), 4: ("Apache-2.0", "folder"), 5: (None, None), 6: (None, None)}
    assert scan_licenses(files.limit(0)).count() == 0


def test_related_licenses_are_told_apart(spark):
    notices = {
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "This program is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "Licensed under the GNU General Public License, version 2": "GPL-2.0",
        "Licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Released under the ISC License": "ISC",
        "// SPDX-License-Identifier: EPL-2.0": "EPL-2.0",
        "Permission is hereby granted to enter the garden on Sundays": None,
    }
    plain = [f"the text of a page under version {k % 9}" for k in range(200)]
    files = spark.createDataFrame([(k, None, t) for k, t in enumerate([*notices, *plain])], "file_id long, path string, text string")
    found = {r["file_id"]: r["license"] for r in scan_licenses(files).collect()}
    assert [found[k] for k in range(len(notices))] == list(notices.values())


def test_wrapped_notices_name_their_version(spark):
    header = "  This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License\n * as published by the Free Software Foundation; either version {}\n * of the License, or (at your option) any later version.\n"
    whole = {
        header.format("", "2"): "GPL-2.0",
        header.format("", "3"): "GPL-3.0",
        header.format("Lesser ", "2.1"): "LGPL-2.1",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone is permitted to copy": "GPL-3.0",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n": None,
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\nnames may be used to\nendorse or promote products derived from this software without\nspecific prior written permission.": "BSD-3-Clause",
    }
    files = spark.createDataFrame([(k, None, t) for k, t in enumerate(whole)], "file_id long, path string, text string")
    found = {r["file_id"]: r["license"] for r in scan_licenses(files).collect()}
    assert [found[k] for k in range(len(whole))] == list(whole.values())


def test_a_licence_at_the_root_passes_to_all_folders(spark):
    rows = [(1, "LICENSE", "Released under the MIT License"), (2, "main.py", ""), (3, "src/a.py", ""), (4, "/abs/b.py", ""), (5, None, "")]
    found = {r["file_id"]: r["license"] for r in scan_licenses(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()}
    assert found == {1: "MIT", 2: "MIT", 3: "MIT", 4: "MIT", 5: None}


def test_tasks_hold_the_words_of_few_texts_at_once():
    """Made-up texts of 16 MB in one batch."""
    batch = pa.array(["some words of a text " * 50] * 16_000)
    tracemalloc.start()
    for first, last in text_slices(batch):
        word_hashes(batch.slice(first, last - first))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
