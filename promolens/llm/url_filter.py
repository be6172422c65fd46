"""URL filter: listed rules first, then the reputation of the host.

A host's reputation is its rate of bad pages, shrunk by beta-binomial priors
down the levels all pages > public suffix > registered domain > host.  A host
with few judged pages stays near its domain's rate; one with many keeps its
own.  A page is blocked when even a low estimate of its host's rate stands out
from the rate of all pages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm.common import read, stored
from promolens.llm.text_quality import is_junk, learn_junk

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

# Words that spam and adult sites name themselves and their pages by.
SPAM_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "casinos", "cialis", "escort", "escorts", "gambling",
              "jackpot", "pills", "poker", "porn", "porno", "sex", "slots", "spam", "viagra", "warez", "xxx")
MIN_LIFT = 3.0  # odds of a bad page on a blocked host, over those of all pages
# Public suffixes of several labels that are common on the web, written as in the
# Public Suffix List: "*." stands for any label, "!" for an exception from that.
SUFFIXES = tuple("""
    co.uk org.uk ac.uk gov.uk me.uk ltd.uk plc.uk net.uk *.sch.uk nhs.uk com.au net.au org.au edu.au gov.au id.au
    co.nz org.nz net.nz ac.nz govt.nz co.za org.za gov.za ac.za com.br net.br org.br gov.br edu.br blog.br com.ar
    gob.ar org.ar edu.ar com.mx org.mx gob.mx edu.mx com.co edu.co gov.co com.pe com.ve com.ec com.uy com.py com.bo
    com.cn net.cn org.cn gov.cn edu.cn ac.cn com.tw org.tw edu.tw gov.tw com.hk org.hk edu.hk co.jp ne.jp or.jp ac.jp
    go.jp ad.jp ed.jp gr.jp co.kr or.kr go.kr ac.kr ne.kr re.kr co.in net.in org.in gov.in ac.in edu.in firm.in co.id
    or.id go.id ac.id sch.id web.id my.id com.my com.sg edu.sg gov.sg com.ph gov.ph edu.ph co.th or.th ac.th go.th in.th
    com.vn edu.vn gov.vn com.pk *.np *.bd *.ck !www.ck com.tr org.tr gov.tr edu.tr co.il org.il ac.il gov.il com.sa
    com.eg com.ng co.ke com.gh com.ua org.ua gov.ua com.pl net.pl org.pl edu.pl gov.pl com.ru com.es org.es com.pt
    com.gr com.cy com.mt com.ro co.at or.at ac.at co.hu asso.fr gouv.fr gov.it edu.it github.io gitlab.io blogspot.com
    netlify.app vercel.app pages.dev web.app firebaseapp.com herokuapp.com
    """.split())

Z = 1.645  # one-sided 95% bound
LEVELS = ("everything", "suffix", "domain", "host")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    after = F.when(url.contains("://"), url.substr(F.locate("://", url) + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))


def listed(rules=RULES) -> Column:
    """The longest rule that fits ``host`` and ``path``, as (rule, verdict)."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        host, slash, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == host) | F.col("host").endswith("." + host))
                           & F.col("path").startswith(slash + path),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def suffix_and_domain(host: Column, suffixes=SUFFIXES) -> Column:
    """Public suffix and registered domain, one label more, as (suffix, domain).

    ``suffixes`` are rules of the Public Suffix List; the longest that fits
    counts, exceptions first, and the last label where none does.  A host that
    is itself a suffix is its own domain.
    """
    def last(labels: int) -> Column:
        return F.substring_index(host, ".", -labels)

    rules = defaultdict(list)
    for rule in suffixes:
        name = rule.lstrip("!*.")
        rules[rule[:1] if rule[:1] in "!*" else "", name.count(".") + 1].append(name)
    fits = [(last(n).isin(names), n - 1) for (kind, n), names in sorted(rules.items()) if kind == "!"]
    for n in range(max((n for _, n in rules), default=0) + 1, 1, -1):
        fits.append((last(n).isin(rules.get(("", n), []))
                     | (last(n - 1).isin(rules.get(("*", n - 1), [])) & (host != last(n - 1))), n))
    return F.coalesce(*[F.when(fit, F.struct(last(n).alias("suffix"), last(n + 1).alias("domain"))) for fit, n in fits],
                      F.struct(last(1).alias("suffix"), last(2).alias("domain")))


def page_outcomes(pages: DataFrame, junk_weights: Sequence[float] = (), max_symbol_words: float = 0.3,
                  spam_words=SPAM_WORDS, max_spam_words: float = 0.05) -> DataFrame:
    """Judge pages by their own address and text: (url, bad).

    A page is bad when its host or path has one of ``spam_words`` between
    characters other than a-z, when more than ``max_spam_words`` of its visible
    words are such, or when its text is junk to the classifier with
    ``junk_weights`` (see ``text_quality.learn_junk``).  Where none was learnt,
    junk is text with more than ``max_symbol_words`` of its words ending in
    three or more symbols.  ``bad`` is null for a page without words whose
    address says nothing.
    """
    text = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    text = F.regexp_replace(text, "&amp;", "&")
    words = F.regexp_count(text, F.lit(r"[^\s]+"))
    junk = (is_junk(text, junk_weights) if junk_weights else
            F.regexp_count(text, F.lit(r"[^\s\p{L}\p{N}]{3,}(?=\s|$)")) > words * max_symbol_words)
    listed_words = "(?:" + "|".join(spam_words) + ")"
    spam = F.regexp_count(text, F.lit(rf"(?i)(?<![\p{{L}}\p{{N}}]){listed_words}(?![\p{{L}}\p{{N}}])"))
    address = F.concat(*host_and_path(F.col("url")))
    return pages.select("url", F.when(address.rlike(f"(?i)(?<![a-z]){listed_words}(?![a-z])"), True)
                        .when(words > 0, junk | (spam > words * max_spam_words)).alias("bad"))


def host_reputation(outcomes: DataFrame, suffixes=SUFFIXES) -> DataFrame:
    """Posterior of the bad-page rate per host: host, judged, bad_rate, low,
    and the rate of all pages as usual.

    ``outcomes`` has host and bad (null: not judged).  At each level the prior
    mean is the posterior mean of the level above, and the prior's weight is
    fitted to how far the groups of the level spread around it (method of
    moments), between 1 and 1,000 pages.  Hosts without a dot are their own
    domain and suffix.
    """
    # Stored, because every level reads the counts again and judging pages is costly.
    hosts = stored(outcomes.groupBy("host").agg(
        F.count("bad").alias("judged"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")), "host_counts")
    levels = hosts.withColumn("part", suffix_and_domain(F.col("host"), suffixes)).select(
        F.lit("").alias("everything"), "part.suffix", "part.domain", "host", "judged", "bad")
    above = levels.groupBy("everything").agg(
        ((F.sum("bad") + 1) / (F.sum("judged") + 2)).alias("mean"))
    usual = above.select(F.col("mean").alias("usual"))
    for parent, level in zip(LEVELS, LEVELS[1:]):
        keys = list(dict.fromkeys([parent, level]))
        groups = (levels.groupBy(*keys).agg(F.sum("judged").alias("n"), F.sum("bad").alias("k"))
                  .join(above.select(parent, "mean"), parent))
        expected = F.col("mean") * (1 - F.col("mean"))
        # E[(k - n m)^2] = n m (1 - m) (1 + (n - 1) rho), and the weight is 1 / rho - 1.
        rho = groups.agg(F.try_divide(F.sum(F.pow(F.col("k") - F.col("n") * F.col("mean"), 2) - F.col("n") * expected),
                                      F.sum(F.col("n") * (F.col("n") - 1) * expected)).alias("rho"))
        weight = F.least(F.greatest(1 / F.greatest(F.coalesce("rho", F.lit(0.0)), F.lit(1e-3)) - 1, F.lit(1.0)),
                         F.lit(1000.0))
        above = groups.crossJoin(F.broadcast(rho.select(weight.alias("weight")))).select(
            level, F.col("n").alias("seen"), ((F.col("k") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("mean"),
            (F.col("n") + F.col("weight")).alias("total"))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("total") + 1))
    return above.crossJoin(F.broadcast(usual)).select(
        "host", F.col("seen").alias("judged"), F.col("mean").alias("bad_rate"),
        F.greatest(F.lit(0.0), F.col("mean") - Z * spread).alias("low"), "usual")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, min_lift: float = MIN_LIFT,
               suffixes=SUFFIXES) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, bad_rate.

    ``outcomes`` (url, bad) are the judged pages.  A host is blocked when its
    odds of a bad page, by the low estimate, are over ``min_lift`` times the
    odds of all pages.  A null URL or one without
    ``://`` has an empty host and is judged like any other host.  Repeated
    pages are judged alike, one row each.
    """
    host, path = host_and_path(F.col("url"))
    known = host_reputation(outcomes.select(host.alias("host"), "bad"), suffixes)
    odds = min_lift * F.col("usual")
    stands_out = F.col("low") > odds / (odds + 1 - F.col("usual"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("hit", listed(rules))
    return judged.join(known, "host", "left").select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", F.when(stands_out, "block").otherwise("allow")).alias("verdict"),
        "bad_rate")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict, with host reputations from the pages' text, judged as labelled documents are."""
    pages = read(spark, folder, "pages")
    weights = learn_junk(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return judge_urls(pages, page_outcomes(pages, weights))
