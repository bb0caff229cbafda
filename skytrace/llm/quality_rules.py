"""Quality rules for documents, and the verdict on the hosts they come from.

Rules are computed per text with built-in functions. A host that fails them
often is rejected as a whole, so that its documents which slipped through go
too. A host with few documents says little by itself: its failure rate is
shrunk towards the rate of all hosts with a beta prior fitted to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.stored import stored

SPACES = "[\\x20\\x09-\\x0D]"
NOT_SPACE = "[^\\x20\\x09-\\x0D]"
NOT_SYMBOLS = "[^#*$%&|<>]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A host goes when its shrunk failure rate is above this.
MAX_HOST_RATE = 0.5


def _windows(hashes: Column) -> Column:
    """A hash for each window of five words; none in a shorter text."""
    def window(i: Column) -> Column:
        return F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))

    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    return F.when(F.size(hashes) >= WINDOW, F.transform(starts, window)).otherwise(F.array().cast("array<bigint>"))


def _side_by_side(windows: Column) -> Column:
    """(hash, position) of every window, sorted: equal windows become neighbours.

    A text of n words costs n log n, also when it is one sentence repeated.
    """
    return F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))


def _starts_of_repeats(pairs: Column) -> Column:
    """Ascending positions of the windows that occur more than once."""
    def has_twin(x: Column, k: Column) -> Column:
        same = [F.get(pairs, k + step)["h"] == x["h"] for step in (-1, 1)]
        return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

    return F.array_sort(F.transform(F.filter(pairs, has_twin), lambda x: x["i"]))


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at `starts`; overlaps count once."""
    gaps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def document_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Rule figures of every document: doc_id, host, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words and base_failed.

    Words are runs of anything but ASCII white space. A null or empty text has
    no words and fails. Texts are read whole and every input row gives one
    output row, repeated rows and rows without an id or host included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(host_col).cast("string").alias("host"),
        F.filter(F.split(text, SPACES + "+"), lambda w: w != "").alias("words"),
        F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"),
    )
    hashed = split.select(
        "doc_id", "host", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windowed = hashed.withColumn("windows", _windows(F.col("hashes"))).drop("hashes")
    # Most texts repeat no window; only the others are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    paired = windowed.withColumn("pairs", F.when(repeats, _side_by_side(F.col("windows")))).drop("windows")
    started = paired.withColumn("starts", F.when(F.col("pairs").isNotNull(), _starts_of_repeats(F.col("pairs"))))
    counted = started.withColumn("n_repeat_words", F.coalesce(_covered(F.col("starts")), F.lit(0).cast("long")))
    return counted.select(
        "doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
    )


def host_rates(rules: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior fitted to all hosts.

    The prior's mean m is the rate over all documents and its strength s comes
    from the spread of the hosts' rates by the method of moments, so that
    alpha = m * s and beta = (1 - m) * s. Hosts that differ no more than chance
    would have them get a strong prior; a single host keeps its own rate.
    """
    hosts = rules.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    totals = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n_docs").alias("n"), F.sum("n_failed").alias("failed"),
        F.sum(F.col("n_docs") * rate * rate).alias("squares"),
    ).select("hosts", "n", (F.col("failed") / F.col("n")).alias("mean"), "squares")
    spread = F.col("squares") / F.col("n") - F.col("mean") * F.col("mean")
    binomial = F.col("mean") * (1 - F.col("mean"))
    # Expected spread: binomial * (hosts / n + (1 - hosts / n) / (strength + 1)).
    share = F.col("hosts") / F.col("n")
    between = (spread / F.nullif(binomial, F.lit(0.0)) - share) / F.nullif(1 - share, F.lit(0.0))
    strength = F.when(F.col("hosts") < 2, F.lit(0.0)).otherwise(
        F.coalesce(1 / F.greatest(between, F.lit(1e-3)) - 1, F.lit(0.0))
    )
    prior = totals.select("mean", F.greatest(strength, F.lit(0.0)).alias("strength"))
    return hosts.join(F.broadcast(prior)).select(  # one row
        "host", "n_docs", "n_failed",
        ((F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))).alias("failure_rate"),
    )


def judged_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    max_host_rate: float = MAX_HOST_RATE,
) -> DataFrame:
    """The figures of `document_rules` with the host's failure_rate and `kept`.

    A document is kept when it passes the rules itself and its host's shrunk
    failure rate is at most `max_host_rate`. Documents without a host are
    judged by themselves alone.
    """
    rules = stored(document_rules(docs, id_col, text_col, host_col), "quality-rules")
    rates = host_rates(rules).select("host", "failure_rate")
    return rules.join(rates, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("failure_rate", F.lit(0.0)) <= max_host_rate)
    )


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """`docs` without the rejected documents; all columns stay as they are.

    A row without an id cannot be named by a verdict and stays.
    """
    rejected = judged_documents(docs, id_col, text_col, host_col).where("not kept").select(F.col("doc_id").alias(id_col))
    return docs.join(rejected.distinct(), id_col, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
