"""Product group suggestions for new and unclassified products, learned from classified ones."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame

_NUM_HASH_FEATURES = 1 << 14
_SMOOTHING = 0.01

# A name starts with the product type, so its first word is upweighted with this many extra tokens.
_FIRST_WORD_WEIGHT = 3

_FEATURE_TOKENS_SQL = f"""
    array_compact(concat(
        words,
        array_repeat('first ' || get(words, 0), {_FIRST_WORD_WEIGHT}),
        array('unit ' || upper(trim(unidade)),
              'price ' || floor(log2(preco_vend)),
              'cost ' || floor(log2(preco_cust)))))"""


def product_group_suggestion(
    products: DataFrame, groups: DataFrame, cutoff: date
) -> DataFrame:
    """Suggest product groups using Naive Bayes on each product's name, unit and price buckets.

    Trains on products with a known group that were registered before ``cutoff``, and predicts one
    of those groups for all remaining products.
    """
    group_codes = groups.selectExpr(
        "codigo as grupo", "codigo as known_group"
    ).distinct()
    tokenised = (
        products.join(group_codes, "grupo", "left")
        .selectExpr(
            "*", r"regexp_extract_all(upper(coalesce(nome, '')), r'\p{L}+', 0) as words"
        )
        .selectExpr(
            "codigo as code",
            "known_group",
            f"{_FEATURE_TOKENS_SQL} as clues",
            f"(known_group is not null and data_cadastro < date'{cutoff}') is true as teaches",
        )
    )
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    features = hashing_tf.transform(tokenised)
    training = features.where("teaches")
    scoring = features.where("not teaches")

    indexer = StringIndexer(inputCol="known_group", outputCol="label").fit(training)
    if not indexer.labels:
        return scoring.selectExpr(
            "code", "known_group", "bigint(null) as suggested_group"
        )
    model = NaiveBayes(smoothing=_SMOOTHING).fit(indexer.transform(training))
    decoder = IndexToString(
        inputCol="prediction", outputCol="suggested", labels=indexer.labels
    )
    return decoder.transform(model.transform(scoring)).selectExpr(
        "code", "known_group", "bigint(suggested) as suggested_group"
    )
