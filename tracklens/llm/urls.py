"""URL filters: rules for hosts and paths, and a classifier for all other URLs.

The classifier is a logistic regression on hashed character trigrams of host and path.
It is trained from a small table of labelled URLs and applied in the same plan, all as
SQL expressions: no URL leaves the JVM, and nothing is shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Host and path from which a rule holds; the longest that fits decides.
RULES = [
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
]

#: Invented URLs of the kind a crawl should leave out: gambling, pills, loans, adult pages, advertising, link
#: farms. Their paths are like those of ordinary sites, so that the names have to tell them apart.
BLOCKED_URLS = """
http://best-casino-bonus.example.com/en/12
http://online-poker-win.example.net/de/204?page=2
https://www.lucky-slots.example.org/fr/31/
http://casino-royal.example.org/en/roulette
https://betting-tips.example.com/es/880
http://www.sports-bets.example.net/en/odds.html
http://m.free-spins.example.com/de/17
http://buy-pills.example.com/en/order
http://cheap-meds.example.net/fr/505#top
https://blog.no-prescription.example.org/en/55
http://diet-pills.example.com/es/miracle
http://cheap-viagra.example.net/en/418
https://fast-cash-loans.example.com/de/apply
http://www.easy-credit.example.org/en/99/
http://earn-money-fast.example.net/fr/620
https://get-rich-quick.example.com/en/71.html
http://free-bitcoin.example.org/es/1000
https://hot-singles.example.com/de/414
https://xxx-videos.example.net/en/7
http://m.free-porn.example.org/fr/live
http://adult-webcams.example.com/en/44
http://www.adult-dating.example.net/es/chat
http://replica-watches.example.net/en/301
https://cheap-bags.example.com/fr/gucci
http://discount-outlet.example.org/de/58
http://free-iphone-winner.example.com/en/claim
https://you-win-prizes.example.net/es/239/
http://seo-spam.example.org/en/buy-links
http://link-farm.example.com/de/900
http://free-traffic-bot.example.net/en/64
https://popup-ads.example.org/fr/banner
http://www.click-tracker.example.com/en/835
http://ad-server.example.net/es/track
https://cracked-keygen.example.org/en/serial
http://free-movies-torrent.example.com/de/411
http://warez-crack.example.net/fr/77
http://casino-bets.example.net/en/4
http://online-casino.example.com/fr/spins
https://free-casino-games.example.org/de/61
http://poker-bonus.example.org/es/70/
https://www.bet-win.example.com/en/live
http://cheap-pills-shop.example.org/fr/12
http://online-pharmacy-meds.example.com/en/8
https://discount-viagra-pills.example.net/de/3
http://payday-loans-online.example.net/en/now
https://instant-cash-credit.example.com/es/41
http://make-money-online.example.org/en/5
http://free-cash-prizes.example.com/fr/66
https://bitcoin-profit.example.net/de/780
http://xxx-adult-cams.example.com/es/2
https://porn-videos.example.org/en/918
http://sexy-singles-chat.example.net/de/30
http://cheap-replica-shop.example.com/en/rolex
https://outlet-discount-bags.example.net/fr/93
http://spam-links.example.net/en/27
https://seo-link-farm.example.org/es/buy
http://ads-popup.example.com/de/tracking
http://track-click-ads.example.net/en/1
http://free-torrent-movies.example.org/fr/84
http://keygen-crack-download.example.com/en/36
""".split()

#: Invented URLs of ordinary sites.
ALLOWED_URLS = """
http://www.morningnews.example.com/world/2024/03/elections
https://blog.gardening.example.org/en/tomatoes
http://docs.library.example.net/reference/arrays.html
https://www.university.example.org/physics/lectures/12
http://recipes.kitchen.example.com/soup/lentil
https://museum.example.org/de/ausstellung/312
http://www.weather.example.net/fr/paris
https://forum.cycling.example.com/thread/8812?page=2
http://history.archive.example.org/letters/1890.html
https://m.travel.example.net/es/madrid
http://www.school.example.com/calendar
https://blog.astronomy.example.org/en/comets/44/
http://city.council.example.net/minutes/2021-05
https://www.bookshop.example.com/novels/harbour
http://birds.nature.example.org/species/robin
https://orchestra.example.net/programme/season
http://m.theatre.example.com/de/programm/98
https://wiki.chemistry.example.org/en/benzene
http://www.hospital.example.net/departments/heart
https://trains.example.com/fr/horaires/205
http://blog.woodwork.example.org/en/chairs/17.html
https://language.courses.example.net/es/verbos
http://www.farmers.example.com/market/prices
https://maps.hiking.example.org/trails/north?view=list
http://chess.club.example.net/games/1972
https://research.institute.example.com/papers/885
http://www.local-paper.example.org/en/sport/311
https://photos.harbour.example.net/album/66#top
http://m.cinema.example.com/en/reviews/540
https://code.projects.example.org/issues/129
http://thornton.example.net/en/about
https://www.anderson.example.com/fr/contact
http://whitehall.example.org/de/77
https://blog.rotherham.example.net/en/960
http://eastwood.example.com/es/533/
https://hastings.example.org/en/685
http://m.leander.example.net/fr/414
https://www.torrington.example.com/en/25
http://intherest.example.org/de/252?page=2
https://stanhope.example.net/en/148.html
http://www.evening-news.example.org/en/politics
https://garden-tools.example.com/de/rasen
http://library-catalogue.example.org/fr/412
https://blog.home-cooking.example.net/es/sopa
http://city-museum.example.com/en/paintings/6
http://river-walks.example.net/en/57/
https://www.train-times.example.org/de/390
http://the-weather.example.com/en/london
http://school-of-music.example.net/fr/8
https://north-county.example.org/en/council
http://old-letters.example.com/es/1871
https://m.bird-watching.example.net/en/wren
http://anthony-hale.example.org/en/about
https://mountain-huts.example.com/de/208
http://health-service.example.org/en/clinics/9
https://www.science-weekly.example.net/fr/774
http://open-maps.example.com/en/tiles
http://book-reviews.example.org/es/novela
https://lighthouse.example.net/en/303.html
http://trade-union.example.com/de/satzung
http://blog.thinking-aloud.example.org/en/640
https://heather-and-stone.example.net/fr/51
http://www.nation-today.example.com/en/227
http://station-road.example.org/es/19
""".split()

BUCKETS = 2048
EPOCHS = 30
RATE = 1.0
#: How much of each weight a step takes away.
DECAY = 0.0002
#: Chance from which a URL is blocked: a page lost costs more than one too many.
BLOCK_FROM = 0.7


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, of equally long ones the first; else null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda r: -len(r[0]))
    found = [F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for rule, verdict in longest_first]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def trigrams(host: Column, path: Column) -> Column:
    """The bucket (from 1) of each trigram of a host and its path, marked at both ends of the host."""
    letters = F.split(F.concat(F.lit("^"), host, F.lit("$"), path, F.lit("$")), "")
    one, two, three = (F.slice(letters, k, F.size(letters) - 2) for k in (1, 2, 3))
    grams = F.zip_with(F.zip_with(one, two, lambda a, b: F.concat(a, b)), three, lambda a, b: F.concat(a, b))
    return F.transform(grams, lambda gram: F.pmod(F.hash(gram), F.lit(BUCKETS)) + 1)


def _chance(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def fit_urls(labelled: DataFrame) -> DataFrame:
    """One row with ``weights``, the bias last, from a small table (url, blocked boolean).

    Stochastic gradient descent in a fixed order. All rows are held in one array, so the
    table should have some hundred at most. Rows without label are left out; without any
    rows all weights are 0.
    """
    buckets = trigrams(*url_parts(F.col("url")))
    rows = labelled.filter("blocked IS NOT NULL").select(F.xxhash64("url").alias("turn"), "url", F.col("blocked").cast("double").alias("label"), buckets.alias("buckets"))
    counts = F.transform(F.sequence(F.lit(1), F.lit(BUCKETS)), lambda b: F.size(F.filter("buckets", lambda x: x == b)) / F.sqrt(F.size("buckets")))
    example = F.struct("turn", "url", "label", F.concat(counts, F.array(F.lit(1.0))).alias("x"))
    table = rows.select(example.alias("row")).agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def step(weights: Column, row: Column) -> Column:
        margin = F.aggregate(F.zip_with(weights, row["x"], lambda w, x: w * x), F.lit(0.0), lambda s, v: s + v)
        # The error is put in an array so that it is worked out once, not for each weight.
        error = F.array(RATE * (row["label"] - _chance(margin)))
        return F.transform(error, lambda e: F.zip_with(weights, row["x"], lambda w, x: w * (1 - DECAY) + e * x))[0]

    zeros = F.array_repeat(F.lit(0.0), BUCKETS + 1)
    epochs = F.flatten(F.array_repeat(F.col("rows"), EPOCHS))
    return table.select(F.aggregate(epochs, zeros, step).alias("weights"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the library: (url, blocked)."""
    rows = [(u, True) for u in BLOCKED_URLS] + [(u, False) for u in ALLOWED_URLS]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def judge_urls(pages: DataFrame, model: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and block_score to rows with a ``url``.

    The verdict is that of the longest rule that fits, else ``block`` where the model's
    block_score (0 to 1) is at least `BLOCK_FROM`, else ``allow``. Null URLs and those without
    ``://`` have an empty host and path, and the model judges them too. Repeated rows are
    judged alike. Input columns with the new names are replaced, others pass through.
    """
    made = ("host", "path", "rule", "verdict", "block_score")
    host, path = url_parts(F.col("url"))
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in made]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"), model.scalar().alias("weights"))
    parts = parts.withColumn("buckets", trigrams(F.col("host"), F.col("path")))
    total = F.aggregate("buckets", F.lit(0.0), lambda s, b: s + F.element_at("weights", b))
    margin = total / F.sqrt(F.size("buckets")) + F.element_at("weights", -1)
    found = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("block_score", _chance(margin))
    model_verdict = F.when(F.col("block_score") >= BLOCK_FROM, BLOCK).otherwise(ALLOW)
    return found.select(*kept, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", model_verdict).alias("verdict"), "block_score")


def page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to keep each page of ``pages`` by its URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, fit_urls(labelled_urls(spark))).select("page_id", "host", "path", "rule", "verdict", "block_score")
