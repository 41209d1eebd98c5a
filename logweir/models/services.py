"""Predict a request's service from historical records, independently of the rules."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from logweir.functions.requests import HOST_AND_PATH
from logweir.functions.syntax import literal
from logweir.operators.frames import collect_at_most, extend
from logweir.session import cached

# Feature hashing limits the model to this many weights per service.
FEATURE_BUCKETS = 1 << 14
MAX_SERVICES = 1_000
SMOOTHING = 0.1


def suggest_services(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``suggested_table`` and ``confidence`` to rows with a lower-cased ``host`` and ``path``.

    Uses naive Bayes over host and path tokens. Both columns are null if ``history`` is empty.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=FEATURE_BUCKETS, binary=True
    )
    examples = (
        _with_word_features(extend(history, **HOST_AND_PATH))
        .groupBy("table_name", "words")
        .count()
    )
    with cached(examples):
        table_rows = collect_at_most(
            examples.select("table_name").distinct(), MAX_SERVICES, "services"
        )
        if not table_rows:
            return extend(
                requests, suggested_table="string(NULL)", confidence="double(NULL)"
            )
        tables = literal(sorted(row.table_name for row in table_rows))
        labelled = extend(examples, label=f"array_position({tables}, table_name) - 1")
        model = NaiveBayes(weightCol="count", smoothing=SMOOTHING).fit(
            hashing_tf.transform(labelled)
        )

    predictions = model.transform(hashing_tf.transform(_with_word_features(requests)))
    return predictions.withColumn("chances", vector_to_array("probability")).selectExpr(
        *requests.columns,
        f"{tables}[array_position(chances, array_max(chances)) - 1] AS suggested_table",
        "array_max(chances) AS confidence",
    )


def _with_word_features(requests: DataFrame) -> DataFrame:
    """Add ``words``: host tokens, directory tokens and a host/first-directory feature cross.

    Some CDNs log full URLs and others only paths, so scheme, host and query are stripped first.
    Server, title and segment numbers do not predict the service and are removed.
    """
    directories = "regexp_extract(path, '^(?:[^/]*//[^/]*)?+([^?#]*/)?')"
    normalised = extend(
        requests,
        _server="regexp_replace(host, '^([^.0-9]*)[0-9]+', '$1')",
        _folders=f"regexp_replace({directories}, '(?<![/0-9])[0-9]+', '')",
    )
    words = (
        "concat(regexp_extract_all(_server, '[a-z0-9]+', 0),"
        " regexp_extract_all(_folders, '/[a-z0-9]+', 0),"
        " array(concat(_server, substring_index(_folders, '/', 2))))"
    )
    return extend(normalised, words=words).drop("_server", "_folders")
