"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    posterior  ~  host prior  x  P(text | language)  x  P(declaration | language)

Each page votes with its text-only language probabilities, and the votes are summed by host,
domain, top-level domain (TLD) and declared language. Priors are smoothed hierarchically: host
toward domain, domain toward TLD, and TLD toward the corpus. As a result, the likelihood dominates
for long texts, the host prior dominates for short ones, and a declared language is weighted by
its observed reliability.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealbook.llm.columns import (
    extract_domain,
    extract_host,
    let,
    readable,
    extract_tld,
)
from sealbook.llm.language_model import LanguageModel
from sealbook.llm.page_text import main_text
from sealbook.llm.page_tree import PageTree
from sealbook.llm.tasks import apply_udf
from sealbook.operators.joins import skew_join
from sealbook.scratch import materialize, materialize_with_metric

UNDETERMINED = "und"

# Country-code TLDs with a single dominant language.
COUNTRY_TLDS_BY_LANGUAGE = {
    "ar": "ae dz eg iq jo kw sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar bo cl ec es mx pe uy ve",
    "fi": "fi",
    "fr": "ci fr mc sn",
    "hu": "hu",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "ao br mz pt",
    "ro": "ro",
    "ru": "ru su",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn hk tw",
}


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    smoothing: float = 5.0,
    hint_odds: float = 20.0,
) -> DataFrame:
    """Return `page_id`, `url`, `language` and `confidence` (posterior probability) for each row.

    `text_language`, `declared_language` and `host_language` give each signal's own prediction.
    `smoothing` is the weight of the parent prior at each level, as a pseudo-count of pages.
    Before votes are counted, a country-code TLD or a declaration multiplies the odds of its
    language by `hint_odds`. A page's own vote is excluded from its prior.

    Missing signals are ignored: HTML that is null, empty or has no letters, a null URL, or a
    declared language unknown to the model. If all signals are missing or the model has no
    languages, the result is `und` with confidence 0. Long pages are not truncated, and ties go to
    the first language by code. Duplicate rows each vote and each get a result. Other columns are
    ignored, and empty input produces empty output.
    """
    if smoothing <= 0 or hint_odds <= 0:
        raise ValueError("the smoothing and the odds must be positive")
    languages = F.lit(model.languages).cast("array<string>")
    language_sums = (
        F.sum(F.col("votes")[index]) for index in range(len(model.languages))
    )
    votes_agg = F.array(
        *(F.coalesce(total, F.lit(0.0)) for total in language_sums)
    ).cast("array<double>")
    signals, corpus_votes = materialize_with_metric(
        _extract_page_signals(pages, model), votes_agg
    )
    corpus_prior = F.lit(
        [
            (votes + 1) / (sum(corpus_votes) + len(corpus_votes))
            for votes in corpus_votes
        ]
    )
    corpus_prior = corpus_prior.cast("array<double>")

    # Small enough to broadcast: at most one row per model language.
    declared_votes = signals.groupBy("declared").agg(votes_agg.alias("declared_votes"))
    df = skew_join(signals, _aggregate_site_votes(signals, votes_agg), ["host"], "left")
    df = df.join(F.broadcast(declared_votes), "declared", "left")

    def boost_prior(hinted_language: Column) -> Column:
        def apply_boost(code: Column, prob: Column) -> Column:
            return F.when(code == hinted_language, prob * hint_odds).otherwise(prob)

        return _normalize_weights(F.zip_with(languages, corpus_prior, apply_boost))

    def smooth_votes(votes_col: str, parent_prior: Column) -> Column:
        other_votes = F.zip_with(
            votes_col, "votes", lambda total, own: F.greatest(total - own, F.lit(0.0))
        )
        smoothed_counts = F.zip_with(
            other_votes, parent_prior, lambda count, prob: count + smoothing * prob
        )
        return F.coalesce(_normalize_weights(smoothed_counts), parent_prior)

    df = df.withColumn("country", _language_for_tld(extract_tld(F.col("host"))))
    prior = boost_prior(F.col("country"))
    for level in ("suffix_votes", "domain_votes", "host_votes"):
        prior = let(
            prior, lambda parent_prior, level=level: smooth_votes(level, parent_prior)
        )
    declared_probs = let(
        boost_prior(F.col("declared")), lambda p: smooth_votes("declared_votes", p)
    )
    # By Bayes' rule, P(declaration | language) ~ P(language | declaration) / P(language).
    declared_likelihood = F.zip_with(
        declared_probs,
        corpus_prior,
        lambda conditional, marginal: conditional / marginal,
    )

    metadata_odds = F.zip_with(
        "prior", declared_likelihood, lambda prob, ratio: prob * ratio
    )
    posterior = _normalize_weights(
        F.zip_with(metadata_odds, "text", lambda odds, log_lik: odds * F.exp(log_lik))
    )
    df = df.withColumn("prior", prior).withColumn("posterior", posterior)

    def get_top_language(scores_col: str) -> Column:
        return F.get(
            languages,
            F.array_position(scores_col, F.array_max(scores_col)).cast("int") - 1,
        )

    has_signal = F.expr(
        "size(text) > 0 AND (has_text OR declared IS NOT NULL OR host IS NOT NULL)"
    )
    return df.select(
        "page_id",
        "url",
        F.when(has_signal, get_top_language("posterior"))
        .otherwise(UNDETERMINED)
        .alias("language"),
        F.when(has_signal, F.array_max("posterior")).otherwise(0.0).alias("confidence"),
        F.when(F.col("has_text"), get_top_language("text")).alias("text_language"),
        F.col("declared").alias("declared_language"),
        F.when(F.isnotnull("host"), get_top_language("prior")).alias("host_language"),
    )


def _extract_page_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's `text` log likelihoods, language `votes` and `declared` language."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(tuple(model))

    def score_page(html: str | None) -> tuple:
        page = PageTree(html)
        text = main_text(page).text
        log_likelihoods = LanguageModel(*broadcast_model.value).log_likelihoods(text)
        return log_likelihoods, any(map(str.isalpha, text)), page.declared_language

    page = apply_udf(
        score_page,
        "text array<double>, has_text boolean, declared string",
        readable("html"),
    )
    df = pages.select(
        "page_id", "url", extract_host(F.col("url")).alias("host"), page.alias("page")
    )
    declared_code = F.regexp_extract(F.lower("page.declared"), "[a-z]+", 0)
    text_probs = _normalize_weights(
        F.transform("page.text", lambda log_lik: F.exp(log_lik))
    )
    return df.select(
        "page_id",
        "url",
        "host",
        "page.text",
        "page.has_text",
        F.when(declared_code.isin(model.languages), declared_code).alias("declared"),
        F.when(F.col("page.has_text"), text_probs)
        .otherwise(F.array_repeat(F.lit(0.0), len(model.languages)))
        .alias("votes"),
    )


def _aggregate_site_votes(signals: DataFrame, votes_agg: Column) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and TLD levels."""
    hosts = (
        signals.filter("host IS NOT NULL").groupBy("host").agg(votes_agg.alias("votes"))
    )
    parent_levels = {
        "domain": extract_domain(F.col("host")),
        "suffix": extract_tld(F.col("host")),
    }
    sites = hosts = materialize(hosts.withColumns(parent_levels))
    for level in parent_levels:
        totals = hosts.groupBy(level).agg(votes_agg.alias(f"{level}_votes"))
        sites = skew_join(sites, totals, [level], "left")
    return sites.selectExpr(
        "host", "votes AS host_votes", "domain_votes", "suffix_votes"
    )


def _language_for_tld(tld: Column) -> Column:
    language_by_tld = {
        cctld: code
        for code, cctlds in COUNTRY_TLDS_BY_LANGUAGE.items()
        for cctld in cctlds.split()
    }
    return F.map_from_arrays(
        F.lit(list(language_by_tld)), F.lit(list(language_by_tld.values()))
    )[tld]


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda total: F.transform(values, lambda value: value / total)
        )

    return let(weights, divide_by_sum)
