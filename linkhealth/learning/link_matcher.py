"""Binary classifier that predicts whether a sitemap link is a product's new URL."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    nullif,
    split,
    zeroifnull,
)

from linkhealth.functions.text import ascii_lower, jaccard, ngrams
from linkhealth.functions.urls import (
    host,
    is_product_page,
    extract_page_name,
    extract_product_number,
    extract_product_domain,
    normalize_handle,
)
from linkhealth.learning import logistic
from linkhealth.sources.folders import Folder

_HOLDOUT_EVERY = 5


def split_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into a training set and a scoring set of holdout (every fifth) and unlabelled pairs."""
    is_train = col("same_product").isNotNull() & (col("pair_id") % _HOLDOUT_EVERY != 0)
    return pairs.filter(is_train), pairs.filter(~is_train).drop("same_product")


def train(labelled_pairs: DataFrame, model_folder: Folder) -> None:
    """Train on pairs with a `same_product` label and save the model to a new folder."""
    train_df = _with_features(labelled_pairs)
    logistic.fit(train_df, list(_feature_columns()), "same_product").save(
        model_folder.path
    )


def score(pairs: DataFrame, model_folder: Folder) -> DataFrame:
    """Score pairs with the saved model, returning `pair_id, score, is_match`."""
    model = PipelineModel.load(model_folder.path)
    scored = logistic.with_probability(model, _with_features(pairs), "score")
    return scored.select("pair_id", "score", (col("score") >= 0.5).alias("is_match"))


def _with_features(pairs: DataFrame) -> DataFrame:
    crawled_handle = normalize_handle(extract_page_name(col("old_url")))
    handles = {
        "crawled_handle": crawled_handle,
        "old_handle": coalesce(
            nullif(normalize_handle(col("producthandle")), lit("")), crawled_handle
        ),
        "new_handle": normalize_handle(extract_page_name(col("link_url"))),
    }
    features = {
        name: zeroifnull(value.cast("double"))
        for name, value in _feature_columns().items()
    }
    return pairs.withColumns(handles).withColumns(features)


def _feature_columns() -> dict[str, Column]:
    old = col("old_handle")
    new = col("new_handle")
    link_url = col("link_url")
    old_words, new_words = (
        array_distinct(split(handle, "[-_ ]")) for handle in (old, new)
    )
    added_words = array_except(new_words, old_words)
    return {
        "same_handle": old == new,
        "same_as_crawled": col("crawled_handle") == new,
        "word_overlap": jaccard(old_words, new_words),
        "trigram_overlap": jaccard(ngrams(old, 3), ngrams(new, 3)),
        "keeps_all_words": array_size(array_except(old_words, new_words)) == 0,
        "adds_no_words": array_size(added_words) == 0,
        # Related products tend to differ in the last word; relisted ones tend to append a number.
        "differs_at_end": (old != new) & (new.startswith(old) | old.startswith(new)),
        "gains_a_number": new.startswith(old)
        & array_join(added_words, "").rlike(r"\d"),
        "names_product_number": array_contains(
            new_words, extract_product_number(col("id"))
        ),
        "same_host": host(link_url) == ascii_lower(extract_product_domain(col("id"))),
        "is_product_page": is_product_page(link_url),
    }
