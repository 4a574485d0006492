"""Judge URLs by host and path rules, and the rest by character statistics.

URLs that a rule accepts or rejects train two Markov models over characters,
with contexts of two, one and no characters: each longer context leans on the
shorter one as far as it has been seen with new characters (Witten-Bell
smoothing). A URL without a rule is judged by the difference of both models'
log-likelihoods per character against a calibrated threshold. Everything is a
DataFrame expression; the models are one table of log-ratios for all triples
of a fixed alphabet, so its size doesn't depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import saved

# "^" and "$" mark both ends, "0" stands for any digit and "*" for anything else.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_%~+:=*^$"
SIZE = len(ALPHABET)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, start of the path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule, as ``host/path`` text, and its verdict; null without one."""
    rule = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule, verdict = F.when(fits, rule_host + rule_path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def character_triples(text: Column) -> Column:
    """Numbers of a text's overlapping character triples, with both ends marked."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]", "0"), r"[^a-z0./\-_%~+:=]", "*")
    codes = F.transform(F.regexp_extract_all(F.concat(F.lit("^^"), plain, F.lit("$")), F.lit("(.)"), F.lit(1)), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    # Each array is shifted against the one before; where one ends first, the number is null.
    pairs = F.zip_with(codes, F.slice(codes, 2, F.size(codes)), lambda a, b: a * SIZE + b)
    return F.filter(F.zip_with(pairs, F.slice(codes, 3, F.size(codes)), lambda ab, c: ab * SIZE + c), F.isnotnull)


def triple_log_ratios(labelled: DataFrame) -> DataFrame:
    """``t`` and ``ratio``: log P(allow) / P(block) of a triple's last character, for every triple.

    ``labelled`` has ``triples`` and ``verdict``. The joined tables have a row
    for each triple, pair or character of the alphabet at most.
    """
    kinds = ("allow", "block")
    parts = [F.floor(F.col("t") / SIZE**2).alias("a"), (F.floor(F.col("t") / SIZE) % SIZE).alias("b"), (F.col("t") % SIZE).alias("c")]

    def summed(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(kind).alias(kind) for kind in kinds])

    def contexts(df: DataFrame, name: str, *keys: str) -> DataFrame:
        """Per context: how often it was seen, and with how many different characters."""
        return df.groupBy(*keys).agg(*[x for k in kinds for x in (F.sum(k).alias(f"{name}_{k}"), F.count_if(F.col(k) > 0).alias(f"{name}_{k}_new"))])

    def named(df: DataFrame, name: str) -> DataFrame:
        return df.withColumnsRenamed({kind: f"{name}_{kind}" for kind in kinds})

    counts = labelled.select(F.explode("triples").alias("t"), "verdict").groupBy("t").agg(*[F.count_if(F.col("verdict") == kind).alias(kind) for kind in kinds])
    triples = saved(counts.select(*parts, *kinds))
    pairs, singles = summed(triples, "b", "c"), summed(triples, "c")
    every = labelled.sparkSession.range(SIZE**3).select(F.col("id").alias("t")).select("t", *parts)
    for table, keys in (
        (named(triples, "n3"), ["a", "b", "c"]), (contexts(triples, "c2", "a", "b"), ["a", "b"]),
        (named(pairs, "n2"), ["b", "c"]), (contexts(pairs, "c1", "b"), ["b"]), (named(singles, "n1"), ["c"]),
    ):
        every = every.join(F.broadcast(table), keys, "left")
    every = every.na.fill(0)
    total = summed(triples.withColumn("all", F.lit(1)), "all")

    def smoothed(kind: str) -> Column:
        chance = (F.col(f"n1_{kind}") + 1) / (F.coalesce(total.select(kind).scalar(), F.lit(0)) + SIZE)
        for order in (1, 2):
            seen, new = F.col(f"c{order}_{kind}"), F.col(f"c{order}_{kind}_new")
            chance = F.when(seen > 0, (F.col(f"n{order + 1}_{kind}") + new * chance) / (seen + new)).otherwise(chance)
        return F.log(chance)

    return every.select("t", (smoothed("allow") - smoothed("block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL, by its longest fitting rule or else by the models.

    A rule fits its host and all subdomains when the path starts with the
    rule's. Returns ``page_id``, ``host``, ``path``, ``rule`` (null without
    one), ``verdict`` and ``score`` (the models' log-likelihood difference per
    character), one row per row of ``pages``. The threshold lies between both
    classes' mean scores, nearer to the class that scatters less; without URLs
    of both classes it is 0. The models read the whole URL, query string and
    all. A null URL has an empty host and path and is judged as an empty text.
    Other columns are ignored.
    """
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.col(url_col).cast("string").alias("url"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    urls = saved(urls.withColumns({"rule": rule, "ruled": ruled, "triples": character_triples(F.coalesce("url", F.lit(""))), "row": F.monotonically_increasing_id()}))
    ratios = saved(triple_log_ratios(urls.where("ruled is not null").select("triples", F.col("ruled").alias("verdict"))))
    own = ["row", "page_id", "host", "path", "rule", "ruled"]
    scored = saved(urls.select(*own, F.explode("triples").alias("t")).join(F.broadcast(ratios), "t").groupBy(*own).agg(F.avg("ratio").alias("score")))
    spread = {f"{name}_{kind}": how(F.when(F.col("ruled") == kind, F.col("score"))) for kind in ("allow", "block") for name, how in (("mean", F.avg), ("wide", F.stddev_pop))}
    sides = scored.agg(*[column.alias(name) for name, column in spread.items()])
    threshold = sides.select(F.expr("(mean_allow * (wide_block + 1e-9) + mean_block * (wide_allow + 1e-9)) / (wide_allow + wide_block + 2e-9)")).scalar()
    by_models = F.when(F.col("score") >= F.coalesce(threshold, F.lit(0.0)), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_models).alias("verdict"), "score")
