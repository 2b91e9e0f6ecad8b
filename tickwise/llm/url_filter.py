"""URL filter: listed rules first, a character language model for the rest.

Two variable-order Markov models, one of accepted and one of rejected URLs,
learn from the URLs that a rule decides.  The others are judged by the mean
difference of the two log-likelihoods per character, cut where it separates
the decided URLs best.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.arrow_text import prepare, spare_name


ORDER = 4                # characters of context
PULL = 4.0               # weight of the shorter context against counts of the longer one
CHARACTERS = 128         # size of the alphabet that the shortest context spreads over
START, END = "\x02", "\x03"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    full = F.coalesce(F.col(url), F.lit(""))
    at = F.instr(full, "://")
    rest = F.when(at > 0, F.substring(full, at + 3, F.length(full))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    ``rules`` are ``(verdict, "host/path")``: a rule fits its host and all
    subdomains where the path starts with the rule's.
    """
    name = verdict = F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        name = F.when(fits, rule).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _character_scores(grams: DataFrame) -> DataFrame:
    """For each n-gram: log-probability of its last character, accepted minus rejected.

    Each order mixes its own counts with the estimate of the next shorter one.
    """
    counts = [F.sum("allow").alias("allow"), F.sum("block").alias("block")]
    joined, accepted, rejected = grams.select("gram"), F.lit(1 / CHARACTERS), F.lit(1 / CHARACTERS)
    for size in range(1, ORDER + 2):
        for kind, length in (("tail", size), ("context", size - 1)):
            part = F.substring("gram", ORDER + 2 - size, length)
            found = grams.groupBy(part.alias("part")).agg(F.struct(*counts).alias(f"{kind}{size}"))
            joined = joined.withColumn("part", part).join(found, "part").drop("part")
        tail, context = F.col(f"tail{size}"), F.col(f"context{size}")
        accepted = (tail["allow"] + PULL * accepted) / (context["allow"] + PULL)
        rejected = (tail["block"] + PULL * rejected) / (context["block"] + PULL)
    return joined.select("gram", F.log(accepted / rejected).alias("gain"))


def _best_cut(scored: DataFrame) -> float:
    """The score that separates accepted from rejected best, both sides weighing the same."""
    step = F.round(F.greatest(F.least("score", F.lit(5.0)), F.lit(-5.0)), 2)
    bins = sorted(scored.where("allow + block > 0").groupBy(step.alias("score"))
                  .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).collect())
    allow, block = sum(b["allow"] for b in bins), sum(b["block"] for b in bins)
    if not allow or not block:
        return float("-inf") if allow or not block else float("inf")
    best, cut, below_allow, below_block = -1.0, 0.0, 0, 0
    for low, high in zip(bins, bins[1:] + [None]):
        below_allow += low["allow"]
        below_block += low["block"]
        right = below_block / block + 1 - below_allow / allow
        if right > best:
            best, cut = right, (low["score"] + high["score"]) / 2 if high else low["score"] + 0.01
    return cut


def judge_urls(df: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``score``.

    ``score`` is the mean log-likelihood difference per character of host and
    path, digits counting as one.  Where the rules decide URLs of one kind
    only, the model gives that verdict; where they decide none, ``allow``.
    Columns with these names are replaced, other columns and repeats stay.
    """
    prepare(df.sparkSession)
    host, path = url_parts(url)
    joined = spare_name(df, "form")
    parsed = df.withColumns({"host": host, "path": path}).drop("score")
    rule, verdict = deciding_rule(F.col("host"), F.col("path"), rules)
    parsed = parsed.withColumns({"rule": rule, "verdict": verdict})
    form = F.translate(F.concat("host", "path"), "123456789", "0" * 9)
    forms = (parsed.select(form.alias("form"), "verdict").groupBy("form")
             .agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")))
    padded = F.concat(F.lit(START * ORDER), "form", F.lit(END))
    grams = forms.select("form", "allow", "block", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("form") + 1), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))).alias("gram"))
    counted = grams.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).checkpoint()
    gains = _character_scores(counted)
    scored = (grams.join(gains, "gram").groupBy("form")
              .agg(F.avg("gain").alias("score"), F.any_value("allow").alias("allow"), F.any_value("block").alias("block"))).checkpoint()
    cut = _best_cut(scored)
    judged = parsed.withColumn(joined, form).join(scored.select(F.col("form").alias(joined), "score"), joined, "left").drop(joined)
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("score") > cut, "allow").otherwise("block")))
