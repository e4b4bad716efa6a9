"""Document quality by text rules and by the record of the host that a document comes from.

Everything is built-in SQL functions: each text is measured inside its own row, hosts are one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUPLICATE_LINES = 0.3
MAX_HOST_FAILURES = 0.6
WINDOW_WORDS = 3


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of the three words from each word on."""
    return F.when(F.size(words) >= WINDOW_WORDS, F.transform(
        F.slice(words, F.lit(1), F.size(words) - (WINDOW_WORDS - 1)),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))).otherwise(
        F.array().cast("array<bigint>"))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words``.

    Columns of these names are replaced. Null counts as the empty text.

    A word is repeated when it lies in a run of three words that occurs twice or more. The windows of a text are
    sorted by hash, so equal ones are neighbours; their starts, sorted again, tell how many words they cover together.
    """
    own = F.col("_own")
    out = docs.withColumn("_own", F.coalesce(F.col(text_col), F.lit("")))
    out = out.withColumn("_words", _words(own)).withColumn(
        "_lines", F.filter(F.split(own, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    out = out.withColumn("_windows", _window_hashes(F.col("_words")))
    windows = F.col("_windows")
    out = out.withColumn("_sorted", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    ordered = F.col("_sorted")
    out = out.withColumn("_starts", F.sort_array(F.transform(F.filter(
        F.transform(ordered, lambda s, k: F.struct(s["i"].alias("i"), (
            F.coalesce(F.get(ordered, k - 1)["h"] == s["h"], F.lit(False))
            | F.coalesce(F.get(ordered, k + 1)["h"] == s["h"], F.lit(False))).alias("twice"))),
        lambda s: s["twice"]), lambda s: s["i"])))
    starts = F.col("_starts")
    covered = F.aggregate(F.transform(starts, lambda at, k: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW_WORDS)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(own, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_own", "_words", "_lines", "_windows", "_sorted", "_starts")


def base_failed() -> Column:
    """Too short, or mostly repeated."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def any_rule_failed() -> Column:
    """The base rules, too many symbols for the words, or too many repeated lines."""
    return (base_failed() | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
            | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines")))


def host_verdicts(judged: DataFrame, host_col: str, failed_col: str,
                  max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Per host: documents ``n``, failures ``k``, the shrunk failure ``rate`` and ``host_ok``.

    Rates are pulled towards the mean of all hosts by a beta prior whose strength is fitted to the spread between hosts
    (method of moments), so a host with few documents is not condemned by them. Rows without a host are left out.
    """
    hosts = judged.where(F.col(host_col).isNotNull()).groupBy(host_col).agg(
        F.count("*").alias("n"), F.sum(F.col(failed_col).cast("long")).alias("k"))
    prior = hosts.agg(
        F.sum("n").alias("all_n"), F.sum("k").alias("all_k"), F.count("*").alias("hosts"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n2"),
        F.sum(F.col("k") * F.col("k") / F.col("n")).alias("k2"))
    mean = F.col("all_k") / F.col("all_n")
    binomial = mean * (1 - mean)
    # Between-host variance: the spread of rates, less what chance alone would give.
    spread = F.try_divide(F.col("k2") - F.col("all_n") * mean * mean - (F.col("hosts") - 1) * binomial,
                          F.col("all_n") - F.col("n2") / F.col("all_n"))
    strength = F.greatest(F.lit(2.0), F.least(F.lit(1000.0), F.when(
        spread > 0, F.try_divide(binomial, spread) - 1).otherwise(F.lit(1000.0))))
    prior = prior.select(mean.alias("mean"), strength.alias("strength"))
    rate = (F.col("k") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    # The prior is a single row.
    return hosts.crossJoin(F.broadcast(prior)).select(
        F.col(host_col).alias("host"), "n", "k", rate.alias("rate"), (rate <= max_failures).alias("host_ok"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """One row per document: id, the text measures, ``base_failed`` and ``kept``.

    ``kept`` is false for a document that fails the base rules, and for every document of a host whose shrunk failure
    rate is too high. A document without a host is judged by its text alone. Repeated rows are judged and
    counted one by one. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(host_col).cast("string").alias("_host"),
                       F.col(text_col).alias("_text"))
    judged = cut_lineage(text_measures(rows, "_text").drop("_text").withColumns(
        {"base_failed": base_failed(), "_failed": any_rule_failed()}))
    verdicts = host_verdicts(judged, "_host", "_failed", max_host_failures).select("host", "host_ok")
    kept = ~F.col("base_failed") & F.coalesce("host_ok", F.lit(True))
    return judged.join(verdicts, F.col("_host") == F.col("host"), "left").select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", kept.alias("kept"))
