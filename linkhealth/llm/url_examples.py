"""A small synthetic training set for users of the URL filter who have no labelled data.

All hostnames are fictional and use reserved domains. A URL is labelled as blocked if it belongs to
a blocked site or has a blocked path on a benign site.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, lit, pmod, posexplode, replace

# News, reference, education, public sector, commerce and hobby sites.
BENIGN_SITES = """
    news daily-news citypost eveningherald sportsdesk weather radio-north magazine
    wiki encyclopedia dictionary docs developer-docs manuals library archive openbooks
    university school-portal research science-journal courses museum
    townhall health-office transport charity
    shop bookstore garden-market travel-guide hardware jobs support
    blog family-blog forum community recipes photos music chessclub roadster
""".split()

# Sites for gambling, unlicensed drugs, pornography, advertising, tracking, spam and piracy.
BLOCKED_SITES = """
    casino royalcasino casino-bonus bets megabets sportsbets-live poker pokerroom poker-jackpot
    slots luckyslots jackpot-slots
    pills cheappills diet-pills pharma pharmadeals discount-pharma
    adult adultcams adult-dating porn freeporn porn-cams xxx xxxclips hot-xxx
    ads adserver popup-ads tracker clicktracker tracker-pixel
    spam spamlinks mail-spam warez warezworld warez-cracks
""".split()

# Most sites are small and have uninformative names. Without such examples, the model treats unseen
# names as a signal to block. Each generated name combines three of these syllables.
_SYLLABLES = "al bre cor dun el fio gar hu ing jo kel lun mar nev or pra quin ros tav wen".split()
_N_SMALL_SITES = 1_000

BENIGN_PATHS = """
    / /index.html /about /contact /search /help/faq /news/2023/budget /articles/river-birds
    /blog/first-steps /wiki/Glacier /docs/install /forum/thread/4812 /products/garden-chair
    /recipes/lentil-soup /events/calendar /en/history /de/impressum /fr/actualites /es/noticias
    /page/17 /category/science /post/905
""".split()

# Spam and phishing pages injected into otherwise benign sites.
BLOCKED_PATHS = """
    /uploads/online-casino-bonus /best-slots-jackpot.html /poker/free-chips /buy-cheap-pills
    /pharma/no-prescription /xxx/videos /free-porn.html /warez/keygen /cracks/serial-keygen.zip
    /verify-account/login.php /secure/verify-password.php /adserver/click /tracker/pixel.gif
""".split()

# Every site category uses every template, so the template does not leak the label.
HOST_TEMPLATES = [
    "*.example.com",
    "www.*.example",
    "*.example.org",
    "*.test",
    "*.example.net",
]


def generate_labelled_urls(spark: SparkSession) -> DataFrame:
    """Generate about 3,000 rows with the columns `site`, `url` and `blocked`.

    Each listed site gets every benign path and some blocked paths. Each small site gets one page.
    """
    site = col("site")
    path = col("path")
    index = col("id")
    listed_sites = BENIGN_SITES + BLOCKED_SITES
    listed_pages = (
        spark.range(len(listed_sites), numPartitions=1)
        .select(
            "id", posexplode(lit(BENIGN_PATHS + BLOCKED_PATHS)).alias("place", "path")
        )
        .select(_pick_by_index(listed_sites, index), "path", index + col("place"))
        .toDF("site", "path", "id")
        .filter(path.isin(BENIGN_PATHS) | (index % 3 == 0))
    )
    site_name = concat(
        *(_pick_by_index(_SYLLABLES, F.hash(index, lit(i))) for i in range(3))
    )
    small_site_pages = spark.range(_N_SMALL_SITES, numPartitions=1).select(
        site_name, _pick_by_index(BENIGN_PATHS, index), "id"
    )
    host = replace(_pick_by_index(HOST_TEMPLATES, index), lit("*"), site)
    return listed_pages.union(small_site_pages).select(
        "site",
        concat(lit("https://"), host, path).alias("url"),
        (site.isin(BLOCKED_SITES) | path.isin(BLOCKED_PATHS)).alias("blocked"),
    )


def _pick_by_index(values: list[str], index: Column) -> Column:
    return get(lit(values), pmod(index, lit(len(values))).cast("int"))
