import re
from collections import Counter

from pyspark.sql import functions as F

from panelcast.llm.quality import host_verdicts, judge_documents


def measured(text):
    """The measures counted word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_measures_equal_a_plain_count(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "source")
    small = spark.createDataFrame(
        [(-1, None, None), (-2, "", "a"), (-3, "a a a a", "a"), (-4, "a b a b a b\n\n a\u00a0b\n a\u00a0b", "a"),
         (-5, "a b c a b c d a b", "b"), (-6, "x y", None)], docs.schema)
    docs = docs.union(small)
    texts = {}
    for r in docs.collect():
        texts.setdefault(r["doc_id"], set()).add(measured(r["text"]))
    got = judge_documents(docs.withColumn("n_words", F.lit("clash"))).collect()
    assert len(got) == docs.count()
    for r in got:
        assert tuple(r[1:6]) in texts[r["doc_id"]]
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_hosts_are_judged_with_a_prior(spark):
    rows = [("good", i % 20 == 0) for i in range(200)] + [("bad", i % 20 != 0) for i in range(200)] + [
        ("other", i % 10 == 0) for i in range(200)] + [("tiny", True), (None, True)]
    found = {r["host"]: r for r in host_verdicts(
        spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed").collect()}
    assert set(found) == {"good", "bad", "other", "tiny"}
    assert found["good"]["host_ok"] and found["other"]["host_ok"] and not found["bad"]["host_ok"]
    # A single failure is pulled towards the other hosts' rates.
    assert found["tiny"]["rate"] < 1


def test_a_failing_host_takes_its_documents_along(spark):
    sound = " ".join(f"w{i}" for i in range(80))
    rows = [(i, sound, "good") for i in range(50)] + [(100 + i, "short" if i else sound, "bad") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(docs).collect()}
    assert kept[0] and not kept[100] and not kept[101]
    assert judge_documents(docs.limit(0)).count() == 0
