"""Quality rules for documents and for the hosts that they come from.

Documents are judged by counts that need no model. A host whose documents mostly fail
is left out as a whole. A host with few documents says little about itself, so its rate
of failures is drawn towards the rate usual among hosts, by a beta prior whose mean and
strength are estimated from all hosts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.session import store

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _joined(half: int) -> Callable[[Column], Column]:
    """From digests of ``half`` words from each word on, those of twice as many."""
    return lambda d: F.zip_with(d, F.slice(d, half + 1, F.size(d)), lambda a, b: F.xxhash64(a, b))


def _repeated_words(words: Column) -> Column:
    """Words in windows of ``WINDOW`` words that occur twice or more in the text."""
    digests = F.transform(words, lambda w: F.xxhash64(w))
    for half in (1, 2, 4):  # digests of 2, 4 and then 8 words, each from two halves
        digests = _with(digests, _joined(half))
    digests = _with(digests, lambda d: F.slice(d, 1, F.greatest(F.size(d) - (WINDOW - 1), F.lit(0))))

    def covered(starts: Column) -> Column:
        # A window adds its words up to the next repeated window.
        new = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(sorted_: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(sorted_, i)["digest"] == x["digest"], F.lit(False))
        again = F.filter(sorted_, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return _with(F.sort_array(F.transform(again, lambda x: x["at"])), covered)

    def count(d: Column) -> Column:
        pairs = F.transform(d, lambda x, i: F.struct(x.alias("digest"), i.alias("at")))
        return F.when(F.size(F.array_distinct(d)) == F.size(d), F.lit(0).cast("long")).otherwise(_with(F.sort_array(pairs), repeated))

    return _with(digests, count)


def count_text(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with counts of their words, characters and repetitions.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in eight-word windows found twice or more in the text. A
    null text counts as empty: all are 0. Columns of these names are replaced.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = documents.select(F.struct("*").alias("row"), whole.alias("text"), F.filter(F.split(whole, SPACE), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = [F.size("words"), F.length(F.array_join("words", "")), F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")),
              _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), _with(F.col("words"), _repeated_words)]
    return rows.select(*[F.col("row")[c].alias(c) for c in documents.columns if c not in made], *[c.cast("long").alias(n) for c, n in zip(counts, made, strict=True)])


#: SQL conditions under which a document fails. The first group rejects it, any counts against its host.
REJECTS = {"short": "n_words < 20", "repetitive": "100 * n_repeat_words > 30 * n_words"}
WARNS = {"symbols": "10 * n_symbols > word_chars", "repeated_lines": "10 * n_dup_lines > n_words"}


def judge_hosts(judged: DataFrame, host: str, limit: float = 0.5) -> DataFrame:
    """For each host its documents ``n``, failures ``bad``, shrunken failure ``rate`` and whether it is ``rejected``.

    ``judged`` has the column ``failed``. A host is rejected if its rate is over ``limit``. Documents without a host are not counted.
    """
    hosts = store(judged.where(F.col(host).isNotNull()).groupBy(host).agg(F.count("*").alias("n"), F.count_if("failed").alias("bad")), "hosts")
    share = F.col("bad") / F.col("n")
    mean, spread, noise = hosts.agg(F.avg(share), F.var_pop(share), F.avg(share * (1 - share) / F.col("n"))).first()
    mean = min(max(mean or 0.0, 1e-4), 1 - 1e-4)
    # The rates of hosts vary by chance too; the prior describes what varies beyond that.
    strength = min(max(mean * (1 - mean) / max((spread or 0.0) - (noise or 0.0), 1e-6) - 1, 1.0), 1000.0)
    rate = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    return hosts.select(host, "n", "bad", rate.alias("rate"), (rate > limit).alias("rejected"))


def apply_rules(documents: DataFrame, text: str = "text", key: str = "doc_id", host: str = "source", limit: float = 0.5) -> DataFrame:
    """``key``, the counts, ``base_failed``, ``host_rate`` and ``kept`` for every document.

    A document is kept if it is not rejected itself, nor its host by ``judge_hosts``. One
    without a host is judged alone. Repeated rows are judged alike, and each counts.
    """
    base, other = (" or ".join(f"({c})" for c in group.values()) for group in (REJECTS, WARNS))
    counts = count_text(documents.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(text).alias("body")), "body")
    judged = store(counts.drop("body").withColumn("base_failed", F.expr(base)).withColumn("failed", F.col("base_failed") | F.expr(other)), "counts")
    hosts = judge_hosts(judged, "host", limit).select("host", F.col("rate").alias("host_rate"), "rejected")
    kept = ~F.col("base_failed") & ~F.coalesce("rejected", F.lit(False))
    return judged.join(hosts, "host", "left").select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate", kept.alias("kept"))
