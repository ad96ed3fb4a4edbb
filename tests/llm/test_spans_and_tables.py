"""Span searches, URL rules, shards and vector links against plain Python versions.

All credentials, cards, numbers and addresses below are made up for the tests.
"""

import collections
import itertools
import random
import re
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from stocklane.llm import personal_data, secrets, sharding
from stocklane.llm.embedding_links import embedding_links
from stocklane.llm.url_filter import judge_urls


def joined(spans, kinds, order):
    return ",".join(f"{kinds[k]}:{a}:{b}" for k, a, b in sorted(spans, key=order))


def test_secrets_equal_python_and_are_masked(spark):
    pick = random.Random(4)
    parts = ["token", "=", ": ", "'", "AKIA", "0123456789abcdef", "ABCDEFGH12", "secret", "é😀", " ", "password", "api_key", "xyz", "Kq8/", "\n"]
    rows = ["".join(pick.choices(parts, k=pick.randint(0, 60))) for _ in range(200)] + [None, "", " token=abcdefghijklmnop" * 1000]
    rows += ["id 123e4567-e89b-12d3-a456-426614174000 key Zx81kQp0LmN7vTqW3rYs9 ok"]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("secrets", F.lit(1))
    found = {r["doc_id"]: r for r in secrets.find_secrets(documents).collect()}
    for k, text in enumerate(rows):
        text = text or ""
        wanted = [(0, *m.span()) for m in re.finditer(r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text, re.A) if len(m[1]) >= 12]
        wanted += [(1, *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        wanted += [(2, *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        got = [(s["kind"], s["start"], s["end"]) for s in found[k]["secrets"]]
        assert sorted(s for s in got if s[0] < 3) == sorted(wanted)
        assert all(text[s["start"] : s["end"]] == s["text"] for s in found[k]["secrets"])
    assert [s["text"] for s in found[len(rows) - 1]["secrets"]] == ["Zx81kQp0LmN7vTqW3rYs9"]
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(documents.drop("secrets")).collect()}
    assert masked[len(rows) - 1] == "id 123e4567-e89b-12d3-a456-426614174000 key [secret] ok"
    assert masked[200] is None and masked[201] == "" and masked[202] == " [secret]" * 1000
    assert secrets.secret_report(documents.limit(0)).count() == 0


def test_random_strings_of_one_letter_case_are_secrets(spark):
    """About one in 100 repeats its characters too often to tell."""
    pick = random.Random(6)
    rows = ["id " + "".join(pick.choices(letters + "0123456789", k=20)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(200)]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert secrets.find_secrets(documents).where("size(secrets) > 0").count() >= 388


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_equals_python_and_contexts_are_learnt(spark):
    pick = random.Random(4)
    parts = [*"0123456789", ".", "@", "a.b", "@x.com", "_q", "+1", " (229) 555-", "4046195599780836", "4046 1955 9978 0836", "-", " ", "é😀", "10.0.0.255", "%", "\n"]
    rows = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(600)] + [None, "", "a" * 100_000 + "@b"]
    hidden = len(rows)
    rows += ["foo bar. Membership number: QX12345-7 baz", *(f"his membership number a{k}@b.com" for k in range(60))]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.personal_data_report(documents).collect()}
    for k, text in enumerate(rows):
        text = text or ""
        wanted = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)] if k != hidden - 1 else []
        wanted += [(1, *m.span()) for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text) if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer("[0-9]([ -]?[0-9])+", text):
            if 13 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
                wanted.append((2, *m.span()))
        wanted += [(3, *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        by_form = ",".join(s for s in found[k]["spans"].split(",") if not s.startswith("context"))
        assert by_form == joined(wanted, personal_data.KINDS, lambda s: s)
    assert found[hidden]["spans"] == "context:28:37"


def test_contexts_are_learnt_among_many_other_seeds(spark):
    """The addresses and the membership number are made up."""
    rows = [*(f"his membership number a{k}@b.com" for k in range(20)), "Membership number: QX12345-7 baz", *["c@d.com " * 100] * 2200]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert personal_data.personal_data_report(documents).where("doc_id = 20").first()["spans"] == "context:19:28"


def test_urls_follow_rules_then_mined_tokens(spark):
    labelled = [(f"http://spam.biz/x/{k}", True) for k in range(30)] + [(f"http://ok.biz/x/{k}", False) for k in range(30)] + [(None, True), ("q", None)]
    pages = [(1, "http://A.spam.BIZ/x/9?q"), (2, "https://ok.biz/x"), (3, None), (4, "nope"), (5, "http://m.example.org/es/1"), (6, "x://com/de/://b#"), (6, "http://spam.biz?a")]
    labels = spark.createDataFrame(labelled, "url string, bad boolean")
    table = spark.createDataFrame(pages, "page_id long, url string").withColumn("host", F.lit(1))
    found = sorted((r["page_id"], r["host"], r["path"], r["rule"] or "", r["verdict"]) for r in judge_urls(table, labels).collect())
    assert found == [
        (1, "a.spam.biz", "/x/9", "", "block"),
        (2, "ok.biz", "/x", "", "allow"),
        (3, "", "", "", "allow"),
        (4, "", "", "", "allow"),
        (5, "m.example.org", "/es/1", "example.org/es/", "block"),
        (6, "com", "/de/://b", "com/de/", "block"),
        (6, "spam.biz", "", "", "block"),
    ]
    assert judge_urls(table, labels.limit(0)).where("confidence is not null").count() == 0


def test_shards_are_even_gapless_and_stable(spark):
    tree, keys = sharding.shard_tree(24), spark.range(24_000).withColumnRenamed("id", "doc_id")
    more = sharding.descend(sharding.grown(tree, 24), F.col("doc_id")).alias("more")
    rows = sharding.place(keys.unionByName(spark.sql("select cast(null as long) doc_id from range(3)")), tree, "doc_id", more).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(24)}
    assert all(found == list(range(len(found))) and 800 < len(found) < 1200 for found in slots.values())
    assert {r["more"] for r in rows if r["more"] != r["shard"]} == {24}


def test_a_changed_weight_moves_rows_only_into_or_out_of_its_subtree(spark):
    """Where a row's old and new way down the tree part, one of them leads to shard 5."""

    def weighed(node, weight):
        children = tuple(weighed(c, weight) for c in node.children)
        return replace(node, children=children, weight=weight if node.shard == 5 else node.weight)

    def way(shard):  # region, rack, shard
        return shard // 8, shard // 4, shard

    tree = sharding.shard_tree(24)
    found = [sharding.descend(t, F.col("id")).alias(name) for name, t in (("even", tree), ("more", weighed(tree, 3.0)), ("less", weighed(tree, 0.2)))]
    rows = spark.range(24_000).select(*found).collect()
    for gains, loses in (("more", "even"), ("even", "less")):
        parted = [next((new, k) for k, (new, old) in enumerate(zip(way(r[gains]), way(r[loses]), strict=True)) if new != old) for r in rows if r[gains] != r[loses]]
        assert {k for _, k in parted} == {0, 1, 2}
        assert all(new == way(5)[k] for new, k in parted)
    for name, share in (("even", 1 / 24), ("more", 3 / 26), ("less", 0.2 / 23.2)):
        assert abs(sum(r[name] == 5 for r in rows) - 24_000 * share) < 5 * (24_000 * share) ** 0.5


def test_vector_links_equal_brute_force(spark):
    draw, rows = np.random.default_rng(2), []
    for size in (1, 2, 3, 20, 60, 1, 5):
        centre = draw.standard_normal(16)
        rows += [(centre + draw.standard_normal(16) * draw.choice([0.05, 0.2, 0.3])).astype(np.float32).tolist() for _ in range(size)]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], rows[0], rows[0]]
    sound = [k for k, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    near = [[] for _ in rows]
    for a in sound:
        for b in sound:
            if a != b and len(rows[a]) == len(rows[b]):
                x, y = np.array(rows[a], float), np.array(rows[b], float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.95:
                    near[a].append(b)
    least = list(range(len(rows)))
    for _ in rows:
        least = [min([least[k], *(least[o] for o in near[k])]) for k in range(len(rows))]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    for r in embedding_links(vectors).collect():
        k = r["vec_id"]
        assert (r["n_links"], r["component_id"], r["kept"]) == (len(near[k]), least[k], least[k] == k)
    assert embedding_links(vectors.limit(0)).count() == 0


def test_links_between_tight_groups_are_counted(spark):
    """Two groups of 15 near copies, each vector linked with all others of both."""
    draw, one, other = np.random.default_rng(3), np.eye(32)[0], np.eye(32)[1]
    centres = [one, 0.965 * one + np.sqrt(1 - 0.965**2) * other]
    rows = [(c + draw.standard_normal(32) * 0.002).tolist() for c in centres for _ in range(15)]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    assert {(r["n_links"], r["component_id"]) for r in embedding_links(vectors).collect()} == {(29, 0)}


def test_rare_pairs_are_found_in_a_larger_table(spark):
    """100 pairs at cosine 0.955 among 20,000 vectors that link with nothing else."""
    draw = np.random.default_rng(5)
    rows = draw.standard_normal((20_000, 48))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    a, b = rows[:100], rows[100:200]
    b -= (a * b).sum(axis=1, keepdims=True) * a
    rows[100:200] = 0.955 * a + np.sqrt(1 - 0.955**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<float>")
    assert embedding_links(vectors).where("n_links = 1").count() >= 198


def test_pattern_scores_equal_plain_python(spark):
    """Made-up values after made-up patterns; identifiers pass scores between patterns."""
    pick, values = random.Random(9), ["a@b.com", "10.0.0.1", "+4912345", "word", "other", "AB1234", "X99-871", "id00012", "q1w2e3r4"]
    pairs = [(f"p {k}", pick.choice(values[: 3 + k % 7] + values[:3] * (k % 5))) for k in range(12) for _ in range(40)]
    pairs += [("p 90", "AB1234")] * 200 + [("p 91", "AB1234"), *[("p 91", "a@b.com")] * 80]
    times, seeds, unknown = collections.Counter(pairs), set(values[:3]), set(values[5:])
    score = {v: float(v in seeds) for v in values}

    def good():
        sums = collections.defaultdict(lambda: [0.0, 2.0])
        for (pattern, value), n in times.items():
            sums[pattern][0] += n * score[value]
            sums[pattern][1] += n
        return {p: a / b for p, (a, b) in sums.items()}

    for _ in range(personal_data.TURNS):
        now = good()
        for value in unknown:
            score[value] = max((now[p] for p, v in times if v == value), default=0.0)
    wanted = {p for p, g in good().items() if g >= personal_data.GOOD}
    table = spark.createDataFrame(pairs + [("left out", "a@b.com")] * 99, "pattern string, value string")
    found = personal_data._good_patterns(table, table.where("pattern != 'left out'").select("pattern").distinct())
    assert {r["pattern"] for r in found.collect()} == wanted and "p 90" in wanted and len(wanted) < 14


def test_mined_rules_equal_brute_force(spark):
    """All token sets of small made-up urls, and urls that share 40 parts, which have too many."""
    pick = random.Random(12)
    paths = [sorted(pick.sample("abcdef", pick.randint(1, 5))) for _ in range(120)]
    labelled = [("x://h/" + "/".join(p), ("a" in p and "b" in p) or ("c" in p and pick.random() < 0.7)) for p in paths]
    tokens = [{"host:h", *p} for p in paths]
    sets = [set(c) for n in range(1, 7) for c in itertools.combinations(["host:h", *"abcdef"], n)]
    rules = []
    for one in sets:
        labels = [bad for (_, bad), t in zip(labelled, tokens) if one <= t]
        if sum(labels) >= 5 and sum(labels) / len(labels) >= 0.8:
            rules.append(one)
    asked = ["/".join(c) for n in range(1, 4) for c in itertools.combinations("abcdefg", n)]
    pages = spark.createDataFrame([(k, f"x://h/{p}") for k, p in enumerate(asked)], "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in judge_urls(pages, spark.createDataFrame(labelled, "url string, bad boolean")).collect()}
    for k, path in enumerate(asked):
        assert found[k] == ("block" if any(r <= {"host:h", *path.split("/")} for r in rules) else "allow")
    assert len(set(found.values())) == 2

    deep = "/".join(f"part{k}x" for k in range(40))
    long = [(f"x://spam/{deep}/{k}", True) for k in range(20)] + [(f"x://ok/{deep}/{k}", False) for k in range(20)] + [("x://ok/y", False)] * 20
    pages = spark.createDataFrame([(1, f"x://spam/{deep}"), (2, f"x://ok/{deep}"), (3, "x://other/part3x")], "page_id long, url string")
    judged = judge_urls(pages, spark.createDataFrame(long, "url string, bad boolean")).collect()
    assert {r["page_id"]: r["verdict"] for r in judged} == {1: "block", 2: "allow", 3: "allow"}
