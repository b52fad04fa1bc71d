"""URL filter: rules first, then a judgement of the words in host and path.

Site names are often several words written as one. A unigram model of the words
on the pages themselves splits them (the segmentation with the highest product of
word probabilities), and a multinomial naive Bayes model compares how likely the
words of host and path are on unwanted sites and in ordinary text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.text import ascii_lower

# Words in the names of sites that sell, gamble, cheat or show adult content.
UNWANTED = tuple(
    "adult ads adserver adsense advert affiliate bet bets betting bingo bitcoin bonus casino cheap cialis clickbait coupon"
    " crypto dating discount escort escorts free gambling hentai hookup jackpot keygen loan loans lottery malware naked nude"
    " payday pharmacy phishing pills poker popup porn porno replica roulette sex sexy slots spam spyware sweepstakes torrent"
    " track tracker tracking viagra warez win winner xxx".split()
)
LONGEST_WORD = 63  # no part of a host name between two dots may be longer
SEEDED = 0.2  # part of an unwanted site's words that comes from the list; the rest is ordinary
PRIOR = 0.1  # share of unwanted sites


@dataclass(frozen=True)
class Rule:
    """Verdict for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def _split(pages: DataFrame) -> DataFrame:
    """page_id, host (A to Z lower-cased) and path; both are empty for a null url or one without ``://``."""
    after = F.coalesce(F.regexp_extract(F.col("url"), r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = ascii_lower(F.regexp_extract(after, r"^[^/?#]*", 0))
    return pages.select("page_id", host.alias("host"), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def word_counts(pages: DataFrame) -> DataFrame:
    """How often each word of ASCII letters and digits stands in the pages' visible text: word, n."""
    bare = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    found = pages.select(F.explode(F.split(ascii_lower(bare), r"[^a-z0-9]+")).alias("word"))
    return found.filter((F.col("word") != "") & (F.length("word") <= LONGEST_WORD)).groupBy("word").count().withColumnRenamed("count", "n")


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable split of a name into words. A string of k letters that is no known word
    counts as seen 1 / 10^k times, so that long unknown names stay whole only if nothing fits."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max(
            (best[start][0] + math.log(counts.get(name[start:end], 10.0 ** -(end - start)) / total), start)
            for start in range(max(0, end - LONGEST_WORD), end)
        ))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _host_words(hosts: DataFrame, counts: DataFrame, total: int, unwanted: tuple[str, ...]) -> DataFrame:
    """The words of every host: host_key (its MD5), words. Only counts of strings inside a name reach its row.
    Listed words count as seen once even if no page has them. Runs of letters too long for a host are split in pieces."""
    pieces = F.regexp_extract_all("host", F.lit(f"[a-z0-9]{{1,{LONGEST_WORD}}}"), F.lit(0))
    each = hosts.select(F.md5("host").alias("host_key"), pieces.alias("pieces")).select("host_key", F.posexplode("pieces").alias("place", "name"))
    names = each.select("name").distinct()
    places = F.sequence(F.lit(1), F.length("name"))
    inside = F.flatten(F.transform(places, lambda s: F.transform(
        F.sequence(F.lit(1), F.least(F.length("name") - s + 1, F.lit(LONGEST_WORD))), lambda k: F.substring("name", s, k)
    )))
    known = names.select("name", F.explode(F.array_distinct(inside)).alias("word")).join(counts, "word", "left")
    known = known.withColumn("n", F.coalesce("n", F.when(F.col("word").isin(*unwanted), F.lit(1))))
    grouped = known.groupBy("name").agg(F.map_from_entries(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n")))).alias("counts"))

    @F.pandas_udf("array<string>")
    def split(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for names, found in batches:
            yield pd.Series([segment(n, dict(c), total) for n, c in zip(names, found)])

    split_names = grouped.select("name", split("name", "counts").alias("words"))
    return each.join(split_names, "name").groupBy("host_key").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("place", "words"))), lambda x: x["words"])).alias("words")
    )


def token_weights(counts: DataFrame, total: int, unwanted: tuple[str, ...] = UNWANTED) -> dict[str, float]:
    """Log-likelihood ratio (unwanted against ordinary) of each listed word; every other word has that of ''."""
    seen = {r["word"]: r["n"] for r in counts.filter(F.col("word").isin(*unwanted)).collect()}
    rest = 1 - SEEDED
    ratio = lambda w: math.log(rest + SEEDED / len(unwanted) / ((seen.get(w, 0) + 1) / (total + 1)))
    return {w: ratio(w) for w in unwanted} | {"": math.log(rest)}


def judge(pages: DataFrame, rules: tuple[Rule, ...] = (), unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Verdict on every page's url.

    ``pages`` has page_id, url and html (whose words give the unigram counts). Returns
    page_id, host, path, rule (the longest that fits, or null), verdict (allow or block),
    words (of host and path, without numbers) and score (log-odds that the site is unwanted). A null
    url, or one without ``://``, has an empty host and path, no words, and is allowed.
    """
    urls = _split(pages)
    counts = word_counts(pages).persist()
    total = counts.agg(F.sum("n")).first()[0] or 1
    weights = token_weights(counts, total, unwanted)
    hosts = _host_words(urls.select("host").distinct(), counts, total, unwanted)
    path_words = F.filter(F.split(ascii_lower(F.col("path")), r"[^a-z0-9]+"), lambda w: w.rlike("[a-z]"))
    every = F.concat(F.coalesce("words", F.array().cast("array<string>")), path_words)
    listed = F.create_map(*[x for w in unwanted for x in (F.lit(w), F.lit(weights[w]))])
    score = F.aggregate(
        F.col("words"), F.lit(math.log(PRIOR / (1 - PRIOR))), lambda s, w: s + F.coalesce(F.try_element_at(listed, w), F.lit(weights[""]))
    )
    judged = (
        urls.withColumn("host_key", F.md5("host")).join(hosts, "host_key", "left")
        .select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("r"), every.alias("words"))
        .withColumn("score", score)
    )
    verdict = F.coalesce("r.verdict", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("r.rule").alias("rule"), verdict.alias("verdict"), "words", "score")
