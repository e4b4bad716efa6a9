import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import packing
from panelcast.llm.mixing import find_exponent, mix_sources, share_budget, tempered_weights
from panelcast.llm.packing import assemble_sequences, crc32_of_ids, pack_documents, piece_digests
from panelcast.llm.tokenizer import load_tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text number {i} " * (i % 37), "big" if i % 3 else f"small{i % 4}", 0) for i in range(900)]
    rows += [(1_000, None, None, 0), (1_001, "", "one", 0), (1_002, "long " * 9_000, "big", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, start int").repartition(5)


def test_pieces_give_back_every_document(docs):
    pieces = pack_documents(docs, TOKENIZER, 1, sequence_tokens=256, window_sequences=4)
    rows = sorted((r.asDict() for r in pieces.collect()), key=lambda r: (r["doc_id"], r["start"]))
    found = {}
    for r in rows:
        assert r["start"] == len(found.get(r["doc_id"], b"")) // 4 and r["length"] == len(r["ids"]) // 4 > 0
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + r["ids"]
    encoder = load_tokenizer(TOKENIZER)
    for r in docs.collect():
        expected = [*encoder.ids(r["text"] or ""), 1]
        assert np.frombuffer(found.pop(r["doc_id"]), "<u4").tolist() == expected
    assert not found
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert sorted(filled) == list(range(len(filled)))
    assert all(filled[i] == 256 for i in range(len(filled) - 1)) and filled[len(filled) - 1] <= 256
    whole = assemble_sequences(pieces, 0, 256).collect()
    assert len(whole) == len(filled) and {len(r["ids"]) for r in whole} == {4 * 256}
    digests = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in piece_digests(pieces).collect()}
    assert digests == {(r["doc_id"], r["start"]): crc32_of_ids(np.frombuffer(r["ids"], "<u4")) for r in rows}


def test_windows_hold_the_target_proportions(docs):
    pieces = pack_documents(docs, TOKENIZER, 1, sequence_tokens=256, window_sequences=8).join(
        docs.select("doc_id", "source"), "doc_id")
    window = F.floor(F.col("sequence_id") / 8)
    share = pieces.groupBy(window.alias("w")).agg(
        (F.sum(F.when(F.col("source") == "big", F.col("length")).otherwise(0)) / F.sum("length")).alias("big"),
        F.sum("length").alias("n")).where("n = 2048").collect()
    overall = pieces.agg(F.sum(F.when(F.col("source") == "big", F.col("length")).otherwise(0)) / F.sum("length")).first()[0]
    assert len(share) > 10 and all(abs(r["big"] - overall) < 0.05 for r in share)


@pytest.mark.parametrize("small", [0, 2_000])
def test_every_window_is_at_its_target_with_any_number_of_sources(spark, small):
    encoder = load_tokenizer(TOKENIZER)
    rows = [(i, "word " * (i % 90), f"large{i % 3}") for i in range(6_000)] + [(10_000 + i, "a few words", f"s{i}") for i in range(small)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    total = {}
    for _, text, source in rows:
        total[source] = total.get(source, 0) + len(encoder.ids(text)) + 1
    # Given targets, the small sources among them; each large one runs dry at another time.
    weights = {"large0": 0.5, "large1": 0.3, "large2": 0.17 if small else 0.2} | {f"s{i}": 0.03 / small for i in range(small)}
    for given in (None, weights):
        pieces = pack_documents(docs, TOKENIZER, 1, sequence_tokens=512, window_sequences=8, weights=given).join(
            docs.select("doc_id", "source"), "doc_id").toPandas()
        assert pieces["length"].sum() == sum(total.values())
        target = given or {source: n / sum(total.values()) for source, n in total.items()}
        windows = min(total[source] / (target[source] * 4_096) for source in ("large0", "large1", "large2"))
        pieces["kind"] = pieces["source"].str.slice(0, 6).where(pieces["source"].str.startswith("large"), "small")
        kinds = {"small": sum(v for s, v in target.items() if s.startswith("s"))} | {k: target[k] for k in ("large0", "large1", "large2")}
        shares = pieces.groupby([pieces["sequence_id"] // 8, "kind"])["length"].sum().unstack(fill_value=0) / 4_096
        assert windows > 20
        for kind in shares.columns:
            # Windows may be off by a few portions, and start some tokens before or after a sequence does.
            assert (shares[kind][:int(windows) - 2] - kinds[kind]).abs().max() < 0.04, kind
        assert pieces.groupby("source")["length"].sum().to_dict() == total


def test_small_sources_beyond_the_own_queues_share_some(spark, monkeypatch):
    monkeypatch.setattr(packing, "OWN_QUEUES", 3)
    monkeypatch.setattr(packing, "SHARED_QUEUES", 4)
    rows = [(i, "word " * (i % 20), f"s{i % 40}") for i in range(2_000)] + [(5_000, None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    pieces = pack_documents(docs, TOKENIZER, 1, sequence_tokens=128, window_sequences=2, weights={"none": 0.0}).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id")["length"].sum()[:-1] == 128).all() and pieces.iloc[-1]["doc_id"] == 5_000
    # Every document is there once, without gaps.
    parts = pieces.sort_values(["doc_id", "start"]).groupby("doc_id")
    assert (parts["length"].sum() == parts["doc_tokens"].first()).all() and len(parts) == len(rows)
    assert (parts["start"].shift(-1).dropna() == (pieces["start"] + pieces["length"]).loc[parts["start"].shift(-1).dropna().index]).all()


def test_packing_nothing(docs):
    assert pack_documents(docs.limit(0), TOKENIZER, 1).count() == 0


def test_exponent_meets_evenness_and_repeats():
    totals = [900_000, 60_000, 30_000, 10_000]
    x = find_exponent(totals, sum(totals), evenness=0.8, max_repeats=100)
    weights = tempered_weights(totals, x)
    assert abs(-sum(w * np.log(w) for w in weights) / np.log(4) - 0.8) < 1e-6
    x = find_exponent(totals, sum(totals), evenness=0.99, max_repeats=3)
    assert abs(max(w * sum(totals) / n for w, n in zip(tempered_weights(totals, x), totals)) - 3) < 1e-6
    assert find_exponent([5, 5, 5], 15) == 1 and find_exponent([7], 7) == 1


def test_a_tiny_source_does_not_hold_the_others_back():
    def quotas(totals, budget, **limits):
        held, exponent, factor = share_budget(totals, budget, **limits)
        return [limits["max_repeats"] * n if n <= held else factor * n ** exponent for n in totals]

    totals = [10_000_000] + [1_000_000] * 19
    for extra in ([], [500], [500, 70_000]):
        budget = 0.9 * sum(totals + extra)
        found = quotas(totals + extra, budget, max_repeats=1.0)
        assert abs(sum(found) - budget) < 1
        assert all(q <= n * (1 + 1e-6) for q, n in zip(found, totals + extra))
        assert found[0] / budget < 0.28 and min(found[1:20]) > 999_000
    found = quotas([900_000, 60_000, 30_000, 10_000], 1e6, evenness=0.99, max_repeats=3.0)
    assert found[1:] == [180_000, 90_000, 30_000] and abs(found[0] - 700_000) < 1


def test_mixture_meets_its_budget_at_every_point(spark):
    rows = [(i, "a" if i % 10 else "b", 10 + i % 7) for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, epoch int")
    mixed = mix_sources(docs, tokens=F.col("epoch"), evenness=0.9, max_repeats=3.0, block_tokens=500).toPandas()
    total = sum(r[2] for r in rows)
    assert abs(mixed["mix_tokens"].sum() - total) < 60
    by_source = mixed.groupby("mix_source")["mix_tokens"].sum()
    share = by_source["b"] / by_source.sum()
    for end in (0.25, 0.5, 0.75):
        early = mixed[mixed["position"] < end].groupby("mix_source")["mix_tokens"].sum()
        assert abs(early["b"] / early.sum() - share) < 0.03
    copies = mixed.groupby(["mix_source", "doc_id"]).size()
    assert share > 0.15 and copies["a"].max() == 1 and copies["b"].max() in (2, 3)
    # Epochs are whole: copies within a source differ by one at most.
    assert copies["b"].max() - copies["b"].min() <= 1
    assert mixed.groupby(["doc_id", "epoch"]).size().max() == 1
    assert mix_sources(docs.limit(0), tokens=F.col("epoch")).count() == 0


def test_mixing_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (2, "", "s"), (None, "word", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sorted(((r["doc_id"], r["mix_source"]) for r in mix_sources(docs).collect()), key=str)
    assert got == [(1, ""), (1, ""), (2, "s"), (None, "s")]
