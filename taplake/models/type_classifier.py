"""Naive Bayes classifier that predicts brewery type from a listing's name and which fields are populated.

Training is a single aggregation and prediction is a narrow transformation, so both scale to large inputs.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.coordinates import has_coordinates
from taplake.functions.text import all_non_empty
from taplake.schemas import BREWERY_TYPES

CLASSIFIER_FIELDS = (
    "name",
    "brewery_type",
    "address_1",
    "phone",
    "website_url",
    "latitude",
    "longitude",
)

# Feature hashing uses every token without having to build a vocabulary.
_NUM_FEATURES = 2**16

# Most hash buckets are empty, so add-one smoothing would overwhelm the observed counts for rare types.
_SMOOTHING = 0.1


def build_examples(listings: DataFrame) -> DataFrame:
    """Return each listing's `id`, feature `tokens`, `label` (its brewery type, if known) and `split`.

    Listings without a known type are `unlabelled`. The rest go to `test` or `train` by the id's last character.
    """
    normalized_type = F.lower(F.trim("brewery_type"))
    label = F.when(normalized_type.isin(*BREWERY_TYPES), normalized_type)
    is_test = F.substring("id", -1, 1).isin("0", "1", "2")
    split = (
        F.when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")
    )
    return listings.select(
        "id",
        _feature_tokens().alias("tokens"),
        label.alias("label"),
        split.alias("split"),
    )


def train_type_model(examples: DataFrame, model_path: str) -> bool:
    """Fit the model on the `train` split and save it. Return False if that split is empty."""
    train_df = examples.filter(F.col("split") == "train")
    if train_df.isEmpty():
        return False
    stages = [
        StringIndexer(inputCol="label", outputCol="label_index"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES),
        NaiveBayes(labelCol="label_index", smoothing=_SMOOTHING),
    ]
    Pipeline(stages=stages).fit(train_df).save(model_path)
    return True


def predict_types(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's `predicted_type` and its probability, `confidence`."""
    indexer, vectorizer, classifier = PipelineModel.load(model_path).stages
    predictions = classifier.transform(vectorizer.transform(examples))
    return predictions.select(
        *examples.columns,
        F.lit(list(indexer.labels))[F.col("prediction").cast("int")].alias(
            "predicted_type"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def _feature_tokens() -> Column:
    """Return the name's unigrams and bigrams, plus one token encoding which other fields are populated."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("name", F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    bigrams = F.array_compact(
        F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
    )
    presence_flags = [
        *(all_non_empty(name) for name in ("address_1", "phone", "website_url")),
        has_coordinates(),
    ]
    presence_token = F.concat_ws(
        ":", F.lit("details"), *(flag.cast("int") for flag in presence_flags)
    )
    return F.array_distinct(F.concat(words, bigrams, F.array(presence_token)))
