"""Quality rules for documents and, above them, for the hosts they come from.

A few counts of each text decide whether it fails. The share of failures of each host is
shrunk towards the average with a beta prior fitted to all hosts, so that a host with few
documents is judged by the average rather than by chance. Documents of hosts whose shrunk
share is too high go as well. Everything is a column expression, an aggregate or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensio.session import ensure_checkpoint_dir

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(docs: DataFrame, text: str = "text", run: int = 5) -> DataFrame:
    """``docs`` without ``text``, with the counts that the rules use (long; input columns of these names are replaced).

    ``n_words`` (separated by white space), ``word_chars`` (characters in words), ``n_symbols`` (of #*$%&|<>),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words inside runs
    of ``run`` words that occur twice or more in the text). All are 0 for missing texts.
    """
    kept = [c for c in docs.columns if c != text and c not in COUNTS]
    rows = docs.select(F.struct(*kept).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    spaced = F.translate("text", _SPACES, " " * len(_SPACES))
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, _SPACES, "") != "")
    # Separate steps, so that each array is made once.
    rows = rows.withColumns({"words": F.array_remove(F.split(spaced, " "), ""), "lines": lines})
    last = F.size("words") - run + 1
    runs = F.transform(F.sequence(F.lit(1), last), lambda at: F.xxhash64(F.slice("words", at, run)))
    rows = rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", _SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(last >= 1, runs).alias("runs"),
    )
    placed = F.array_sort(F.transform("runs", lambda value, at: F.struct(value.alias("run"), at.alias("at"))))
    rows = rows.withColumn("sorted", F.when(F.size("runs") > F.size(F.array_distinct("runs")), placed))

    def repeated(one: Column, at: Column) -> Column:
        before, after = F.get("sorted", at - 1)["run"], F.get("sorted", at + 1)["run"]
        return F.when((one["run"] == before) | (one["run"] == after), one["at"])

    places = F.array_sort(F.array_compact(F.transform("sorted", repeated)))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end")),
        lambda seen, at: F.struct(
            (seen["total"] + at + run - F.greatest(at, seen["end"])).alias("total"), (at + run).alias("end")
        ),
        lambda seen: seen["total"],
    )
    counts = [F.coalesce(covered, F.lit(0).cast("long")).alias(c) if c == "n_repeat_words" else F.col(c) for c in COUNTS]
    return rows.select("row.*", *counts)


def judge_by_host(
    docs: DataFrame, failed: Column, host: str = "source", text: str = "text", max_failure_rate: float = 0.5
) -> DataFrame:
    """The documents without their texts, with their counts, ``base_failed`` and ``kept``.

    ``failed`` is a condition on the counts of ``text_counts``. A document is kept if it does not fail and its
    host's shrunk failure rate, added as ``host_failure_rate``, is at most ``max_failure_rate``. Documents
    without a host are judged on their own. Input columns with the names of added ones are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    judged = text_counts(docs.drop("base_failed", "kept", "host_failure_rate"), text)
    judged = judged.withColumn("base_failed", failed).checkpoint()
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host)
    hosts = hosts.agg(F.count("*").alias("_n"), F.avg(F.col("base_failed").cast("int")).alias("_rate"))
    mean, variance, inverse = hosts.agg(F.avg("_rate"), F.var_pop("_rate"), F.avg(1 / F.col("_n"))).first()
    a, b = _beta_prior(mean or 0.0, variance or 0.0, inverse or 1.0)
    shrunk = (F.col("_rate") * F.col("_n") + a) / (F.col("_n") + a + b)
    verdicts = hosts.select(host, shrunk.alias("host_failure_rate"))
    accepted = F.coalesce(F.col("host_failure_rate") <= max_failure_rate, F.lit(True))
    return judged.join(verdicts, host, "left").withColumn("kept", ~F.col("base_failed") & accepted)


def _beta_prior(mean: float, variance: float, inverse_size: float) -> tuple[float, float]:
    """Parameters of the beta distribution of failure rates, by moments.

    The variance between hosts is what is left after the chance variation of rates measured on
    few documents. At least half a failure and half a success are assumed.
    """
    chance = mean * (1 - mean) * inverse_size
    between = max(variance - chance, 1e-4)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    return max(0.5, mean * strength), max(0.5, (1 - mean) * strength)
