"""Text classification of company sectors from business descriptions."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, avg, col, from_json, lit, substring, when

from tapewright.functions.evaluation import unpack_struct
from tapewright.learning.fitting import ScoringResult, fit_and_save
from tapewright.operators.rows import latest_per_key
from tapewright.sources.scratch import materialize

# The company key is a hash, so splitting on its first digit gives a deterministic 25% holdout.
TEST_KEY_DIGITS = ("0", "1", "2", "3")
# Number of hash buckets. Feature hashing bounds the model size without dropping any words.
NUM_HASH_FEATURES = 2**20


def build_description_dataset(raw: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the companies that have a ``description``, with their ``split``: train, test or unlabelled."""
    envelope = from_json(
        "record_content", "ticker string, raw_data struct<longBusinessSummary string>"
    )
    descriptions = raw.select("ingestion_time", unpack_struct(envelope)).select(
        "ticker",
        "ingestion_time",
        col("raw_data.longBusinessSummary").alias("description"),
    )
    latest = latest_per_key(
        descriptions.filter(col("description") != ""),
        ["ticker"],
        ["ingestion_time", "description"],
    )
    is_held_out = substring("company_pk", 1, 1).isin(*TEST_KEY_DIGITS)
    split = (
        when(col("sector").isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return dimension.join(latest, "ticker").select(
        "ticker", split.alias("split"), "sector", "description"
    )


def predict_sector(companies: DataFrame, model_path: str) -> ScoringResult:
    """Fit naive Bayes on the train split of ``build_description_dataset`` and predict a sector for every row."""
    companies = materialize(companies)
    train_df = companies.filter(col("split") == "train")
    passthrough_cols = ["ticker", "split", "sector"]
    if train_df.isEmpty():
        null_predictions = {
            "predicted_sector": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return ScoringResult(
            companies.select(passthrough_cols).withColumns(null_predictions)
        )
    model = fit_and_save(_build_pipeline(), train_df, model_path)
    scored = score_descriptions(model, companies).select(
        *passthrough_cols, "predicted_sector", "confidence"
    )
    sector = col("sector")
    accuracies = scored.filter(col("split") == "test").agg(
        avg((sector == col("predicted_sector")).cast("int")).alias("test_accuracy"),
        avg((sector == _get_sector_labels(model)[0]).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return ScoringResult(scored, accuracies.first().asDict())


def score_descriptions(model: PipelineModel, companies: DataFrame) -> DataFrame:
    """Add a saved model's ``predicted_sector`` and ``confidence`` to rows that have a ``description``."""
    predictions = PipelineModel(model.stages[1:]).transform(companies)
    return predictions.select(
        *companies.columns,
        lit(_get_sector_labels(model))[col("prediction").cast("int")].alias(
            "predicted_sector"
        ),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def _build_pipeline() -> Pipeline:
    # Text with no words yields one empty token, so the vocabulary is never empty.
    tokenizer = RegexTokenizer(
        inputCol="description",
        outputCol="words",
        pattern=r"\p{L}+|^",
        gaps=False,
        minTokenLength=0,
    )
    buckets_sql = (
        f"transform(words, word -> string(pmod(xxhash64(word), {NUM_HASH_FEATURES})))"
    )
    hasher = SQLTransformer(statement=f"SELECT *, {buckets_sql} AS slots FROM __THIS__")
    # The vocabulary can hold every bucket. Only unused buckets are dropped, as they would dominate the smoothing.
    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="features", binary=True, vocabSize=NUM_HASH_FEATURES
    )
    # Sectors are imbalanced, and standard naive Bayes is biased towards large classes (Rennie et al., ICML 2003).
    classifier = NaiveBayes(modelType="complement")
    return Pipeline(
        stages=[
            StringIndexer(inputCol="sector", outputCol="label"),
            tokenizer,
            hasher,
            vectorizer,
            classifier,
        ]
    )


def _get_sector_labels(model: PipelineModel) -> list[str]:
    """Return the model's sector labels, most frequent first."""
    return model.stages[0].labels
