"""Which web addresses to keep: listed rules first, a character language model for the rest.

Addresses that a rule decides are the training data.  Two smoothed Markov models
of variable order, one of accepted and one of rejected addresses, give each
character a log-likelihood ratio; an address is judged by the mean over its
characters.  The threshold comes from decided addresses held out of training.

Characters are folded into 32 classes, so a model has at most 32^4 rows however
many addresses it was trained on, and may be broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracescope.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Longest context in characters, and the weight of the next shorter context's estimate.
CONTEXT = 3
SHORTER = 4.0
#: One in so many decided addresses sets the threshold instead of training the models.
HELD_OUT = 5


class Rule(NamedTuple):
    """Accept or reject addresses of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the path, query or fragment, A to Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text between the host and the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of length, rule and allow; null if none does."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.allow).alias("allow"))) for r in rules]
    return F.array_max(F.array(*fits))


def _folded(host: Column, path: Column) -> Column:
    """Lower-case letters, 0 for digits, / . - and _ for the rest, after a blank start."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.concat(host, path)), "[0-9]", "0"), "[^a-z0/.-]", "_")
    return F.concat(F.lit("^" * CONTEXT), plain)


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character of each address: the character after its context."""
    at = F.sequence(F.lit(1), F.length("folded") - CONTEXT)
    return urls.where(F.length("folded") > CONTEXT).select(*keep, F.explode(F.transform(
        at, lambda i: F.substring(F.col("folded"), i, F.lit(CONTEXT + 1)))).alias("gram"))


def train(decided: DataFrame) -> list[DataFrame]:
    """Log-likelihood ratio of each character after 0, 1, ... CONTEXT characters seen in training.

    ``decided`` has folded and allow.  Each estimate is smoothed by that of the
    next shorter context; the shortest by equal chances for all characters.
    """
    counts = cut_lineage(_grams(decided, "allow").groupBy("gram").agg(
        F.count_if("allow").alias("good"), F.count_if(~F.col("allow")).alias("bad")))
    levels: list[DataFrame] = []
    for k in range(CONTEXT + 1):
        here = counts.groupBy(F.substring("gram", CONTEXT + 1 - k, k + 1).alias("gram")).agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad")).withColumn("context", F.expr(f"left(gram, {k})"))
        totals = here.groupBy("context").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        here = here.join(totals, "context")
        if k:
            here = here.withColumn("shorter", F.expr(f"right(gram, {k})")).join(
                levels[-1].select(F.col("gram").alias("shorter"), F.col("p_good").alias("q_good"),
                                  F.col("p_bad").alias("q_bad")), "shorter")
        else:
            here = here.withColumns({"q_good": F.lit(1 / 32), "q_bad": F.lit(1 / 32)})
        p = lambda n: (F.col(n) + SHORTER * F.col(f"q_{n}")) / (F.col(f"all_{n}") + SHORTER)
        levels.append(cut_lineage(here.select("gram", p("good").alias("p_good"), p("bad").alias("p_bad"))))
    return [level.select("gram", F.log(F.col("p_good") / F.col("p_bad")).alias("ratio")) for level in levels]


def score(urls: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``url`` and the mean log-likelihood ratio of its characters, each after its longest known context."""
    grams = _grams(urls, "url")
    for k, level in enumerate(levels):
        grams = grams.withColumn("tail", F.expr(f"right(gram, {k + 1})")).join(
            F.broadcast(level.select(F.col("gram").alias("tail"), F.col("ratio").alias(f"r{k}"))), "tail", "left")
    known = F.coalesce(*[F.col(f"r{k}") for k in reversed(range(len(levels)))], F.lit(0.0))
    return grams.groupBy("url").agg(F.avg(known).alias("score"))


def threshold(scored: DataFrame) -> float:
    """The score that lies as many standard deviations from the accepted as from the rejected mean."""
    seen = {r["allow"]: (r["m"], r["s"]) for r in scored.groupBy("allow").agg(
        F.avg("score").alias("m"), F.coalesce(F.stddev_pop("score"), F.lit(0.0)).alias("s")).collect()}
    if len(seen) < 2:
        return 0.0
    (good, wide), (bad, narrow) = seen[True], seen[False]
    return (good * narrow + bad * wide) / (narrow + wide) if narrow + wide else (good + bad) / 2


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` (page_id, url) with host, path, the rule that decides, its or the model's verdict, and score.

    ``score`` is null where a rule decides.  An address without host and path
    (null, empty or without ``://``) is rejected, as it leads nowhere.  If no
    rule accepts or none rejects anything, the threshold is 0.  Repeated rows
    are judged alike.
    """
    parts = pages.select("page_id", "url").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    urls = cut_lineage(ruled.groupBy("url", "host", "path").agg(F.first("found.allow").alias("allow")).select(
        "url", "allow", _folded(F.col("host"), F.col("path")).alias("folded")))
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    levels = train(urls.where(F.col("allow").isNotNull() & ~held))
    scored = cut_lineage(score(urls.where(F.col("allow").isNull() | held), levels))
    least = threshold(scored.join(urls.where("allow is not null").select("url", "allow"), "url"))
    judged = ruled.join(scored, "url", "left")
    allow = F.coalesce(F.col("found.allow"), F.col("score") >= least, F.lit(False))
    return judged.select("page_id", "url", "host", "path", F.col("found.rule").alias("rule"),
                         F.when(allow, "allow").otherwise("block").alias("verdict"),
                         F.when(F.col("found").isNull(), F.col("score")).alias("score"))
