import random

import numpy as np
import pytest

from panelcast.llm.queries import repeat_digests
from panelcast.llm.repeats import collapse_repeats, find_runs


def runs_by_definition(words, least_words, least_periods):
    """Every stretch that keeps a period and cannot be extended, without those that have a smaller period."""
    found = set()
    for period in range(1, len(words) // least_periods + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + period
                smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
                if length >= max(least_words, least_periods * period) and not smaller:
                    found.add((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least_words,least_periods", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_those_by_definition(least_words, least_periods):
    draw = random.Random(least_words)
    for _ in range(600):
        words = []
        for _ in range(draw.randrange(8)):
            part = [draw.randrange(3) for _ in range(draw.randrange(1, 6))]
            words += (part * draw.randrange(1, 7))[:draw.randrange(1, 30)]
        got = [tuple(run) for run in find_runs(np.array(words, np.int64), least_words, least_periods).tolist()]
        assert got == runs_by_definition(words, least_words, least_periods)


def test_collapsed_texts_and_digests_of_odd_rows(spark):
    rows = [(1, "x a b a b\ta b a b  y", 0), (2, None, 0), (3, " \n", 0), (4, "one  two", None), (None, "no " * 7, 0), (4, "one  two", 0),
            (5, "A a A a a a", 0), (6, "é é " * 6, 0), (7, "p q " * 40_000 + "end", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = collapse_repeats(docs)
    assert sorted(((r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in got.collect()), key=str) == sorted([
        (1, [(1, 8, 2)], "x a b y"), (2, [], ""), (3, [], ""), (4, [], "one two"), (None, [(0, 7, 1)], "no"), (4, [], "one two"),
        (5, [], "A a A a a a"), (6, [(0, 6, 1)], "é é"), (7, [(0, 80_000, 2)], "p q end")], key=str)
    digests = {r["doc_id"]: r for r in repeat_digests(got).collect()}
    assert digests[1][1:6] == (1, 1, 8, 2, 4000) and digests[2][1:6] == (0, None, None, None, None)
    assert collapse_repeats(docs.limit(0)).count() == 0


def test_the_longest_run_wins_and_then_the_first(spark):
    docs = spark.createDataFrame([(1, "b " * 7 + "x " + "a " * 9 + "y " + "c " * 9)], "doc_id long, text string")
    row = repeat_digests(collapse_repeats(docs)).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 8, 9, 1, 9000)
