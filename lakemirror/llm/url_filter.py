"""Allow or block web pages by their URL.

Rules decide where one fits: a host with its subdomains, and a path prefix. For all other URLs a
logistic regression judges the characters of host and path, hashed as n-grams; it learns from a
small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N_FEATURES = 1 << 13
SIZES = (3, 4, 5)

#: Examples to learn from where no table of one's own exists: addresses made up in the style of
#: sites worth reading and of sites that sell, bet, date or hand out pirated files.
GOOD_URLS = """
www.city-library.example.org/catalogue/novels        news.morning-post.example.com/politics/budget-vote
en.encyclopedia.example.org/wiki/photosynthesis      blog.bread-baking.example.net/sourdough-starter
www.university.example.edu/physics/lectures/optics   docs.data-tools.example.io/guide/install.html
forum.gardeners.example.com/thread/4711/tomatoes     www.weather-office.example.gov/forecast/coast
recipes.grandmother.example.net/soup/lentil          journal.medicine.example.org/2021/heart-study
www.museum-of-trains.example.org/visit/hours         m.football-report.example.com/en/match/82
history.old-maps.example.net/fr/paris-1850           www.parliament.example.gov/bills/217
travel.mountain-huts.example.com/de/routen/12        learn.mathematics.example.org/algebra/groups
www.sea-birds.example.net/species/puffin.html        blog.the-reader.example.com/en/853
thinking.example.org/en/471                          www.theatre.example.com/es/programa/305
science.other-worlds.example.org/fr/saturne          m.the-engineer.example.net/en/25
"""
BAD_URLS = """
www.casino-royal.example.com/en/bonus                online-casino-win.example.net/slots/free-spins
www.poker-jackpot.example.com/bet/now                best-betting-tips.example.org/win/money
cheap-pills-online.example.com/viagra/buy            www.pills-discount.example.net/order/no-prescription
buy-followers.example.com/cheap/offer                replica-watches-cheap.example.org/sale/rolex
www.adult-dating-xxx.example.com/hot/singles         free-porn-videos.example.net/xxx/11
payday-loans-fast.example.com/apply/now              earn-money-fast.example.org/click/here
spam-farm.example.com/links/page/9                   www.link-farm-seo.example.net/backlinks/buy
free-download-crack.example.com/keygen/full          torrent-warez.example.org/crack/movies
win-a-free-phone.example.net/claim/prize             crypto-doubler.example.com/invest/bonus
"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL or without ``://``."""
    def part(i: int) -> Column:
        found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
        return F.coalesce(found, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule (``host/path``) that fits, as a struct of ``rule`` and ``verdict``, else
    NULL. A rule fits its host and all subdomains, if the path starts with the rule's path."""
    fitting = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        name, slash, start = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith(f".{name}")) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _grams(df: DataFrame) -> DataFrame:
    """Add the hashed n-grams of ``host`` and ``path`` as the vector ``_x``; host and path count
    apart from each other."""
    def grams(text: Column, mark: str, n: int) -> Column:
        whole = F.concat(F.lit(mark), text, F.lit("$"))
        places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(whole) - (n - 1)))
        return F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(whole, i, F.lit(n))))
    parts = [grams(F.col(c), m, n) for c, m in (("host", "^"), ("path", "/")) for n in SIZES]
    return HashingTF(numFeatures=N_FEATURES, binary=True, inputCol="_grams", outputCol="_x").transform(
        df.withColumn("_grams", F.concat(*parts))).drop("_grams")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in examples: ``url, blocked`` (1 or 0)."""
    rows = [F.struct(F.lit(f"http://{u}").alias("url"), F.lit(float(bad)).alias("blocked"))
            for bad, urls in enumerate((GOOD_URLS, BAD_URLS)) for u in urls.split()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def fit_urls(labelled: DataFrame, penalty: float = 0.01) -> LogisticRegressionModel:
    """Learn from ``url`` and ``blocked``; rows with a NULL in either are left out."""
    host, path = url_parts(F.col("url"))
    rows = labelled.where("url is not null and blocked is not null").select(
        host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("blocked"))
    return LogisticRegression(featuresCol="_x", labelCol="blocked", regParam=penalty).fit(_grams(rows))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel,
               rules: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Add ``host, path, rule`` (NULL if none fits), ``verdict`` (``allow`` or ``block``) and
    ``block_score`` (the model's, 0 to 1) to rows with ``url``. Columns of these names are
    replaced; equal URLs get equal verdicts; a URL without host is left to the model."""
    host, path = url_parts(F.col("url"))
    rows = _grams(pages.withColumns({"host": host, "path": path}))
    chance = vector_to_array(F.col("_p"))[1]
    judged = (model.setProbabilityCol("_p").setRawPredictionCol("_r").setPredictionCol("_c")
              .transform(rows).withColumn("block_score", chance))
    found = longest_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return (judged.withColumn("_rule", found)
            .withColumn("rule", F.col("_rule.rule"))
            .withColumn("verdict", F.coalesce(F.col("_rule.verdict"), by_model))
            .drop("_rule", "_x", "_p", "_r", "_c"))
