"""Infer the country of posts without a place, training on the few that are geotagged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    floor,
    lit,
    nullif,
    regexp_extract,
    shiftright,
    struct,
)

from postpulse.functions.times import utc_hour_of_day
from postpulse.learning.models import (
    fit_token_classifier,
    assign_split,
    training_rows,
    with_prediction,
)
from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.operators.statuses import get_first_deliveries
from postpulse.sources import scratch

# The classifier must fit in memory. This is about ten times the number of countries, so exceeding it indicates bad data.
MAX_COUNTRIES = 2500


def _prepare_posts(statuses: DataFrame) -> DataFrame:
    """Return each status with its known country, its split, and `tokens` for language, name script and time of day."""
    # Unicode scripts roughly follow blocks of 128 code points, so the block of a name's first letter is a proxy for its script.
    script = shiftright(F.ascii(regexp_extract("user.name", r"\p{L}", 0)), 7)
    country_code = nullif("place.country_code", lit(""))
    posts = get_first_deliveries(
        statuses, "author_id", "lang", country_code=country_code, script=script
    )
    tokens = array(
        concat_ws(" ", lit("language"), "lang"),
        concat_ws(" ", lit("script"), "script"),
        concat_ws(" ", lit("quarter"), floor(utc_hour_of_day("received_at") / 6)),
    )
    is_labelled = col("country_code").isNotNull() & col("author_id").isNotNull()
    split = assign_split("author_id", is_labelled)
    return posts.select(
        "id", "author_id", "country_code", split.alias("split"), tokens.alias("tokens")
    )


def _train(train_df: DataFrame, model_path: str) -> bool:
    """Save each geotagged account's most frequent country and a fallback classifier. Return False if the input is empty.

    Accounts are weighted equally, so a high-volume account cannot dominate the predictions for a language.
    """
    counts = train_df.groupBy("author_id", "country_code", "tokens").count()
    weight = col("count") / F.sum("count").over(Window.partitionBy("author_id"))
    weighted = scratch.save(counts.withColumn("weight", weight), "country-examples")
    ranked_countries = (
        weighted.rows.groupBy("country_code")
        .sum("weight")
        .orderBy(desc("sum(weight)"), "country_code")
    )
    countries = [row.country_code for row in ranked_countries.take(MAX_COUNTRIES + 1)]
    if len(countries) > MAX_COUNTRIES:
        raise ValueError(
            f"the training rows have over {MAX_COUNTRIES} different country codes"
        )
    if countries:
        fit_token_classifier(
            weighted.rows, "country_code", countries, model_path, 2**12, smoothing=0.001
        )
        author_country_counts = weighted.rows.groupBy("author_id", "country_code").agg(
            F.sum("count").alias("posts")
        )
        home_countries = author_country_counts.groupBy("author_id").agg(
            F.max(struct("posts", "country_code"))["country_code"].alias("home")
        )
        home_countries.write.parquet(f"{model_path}/homes")
    weighted.discard()
    return bool(countries)


def infer_country(statuses: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training split, save the model, and return `(id, split, country_code, predicted)` for every status.

    The split is by account, so the test rows measure accuracy on accounts with no known location.
    """
    posts = scratch.save(_prepare_posts(statuses), "country-clues")
    columns = ["id", "split", "country_code"]
    if not _train(training_rows(posts.rows), model_path):
        return posts.rows.select(*columns, lit(None).cast("string").alias("predicted"))

    home_countries = statuses.sparkSession.read.schema(
        "author_id bigint, home string"
    ).parquet(f"{model_path}/homes")
    predictions = with_prediction(posts.rows, model_path).drop("tokens")
    has_author = col("author_id").isNotNull()
    hot_keys = HotKeys.among(posts.rows, "author_id", posts.size)
    joined_df = salted_join(
        predictions.filter(has_author), home_countries, "author_id", hot_keys, "left"
    )
    all_predictions = joined_df.unionByName(
        predictions.filter(~has_author), allowMissingColumns=True
    )
    return all_predictions.select(
        *columns, coalesce("home", "predicted").alias("predicted")
    )
