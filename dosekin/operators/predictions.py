"""Predict values missing from the sources: dose forms, class codes and next quarter's payment limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.functions.features import concentrations, text_features
from dosekin.functions.numbers import is_positive
from dosekin.functions.reuse import let
from dosekin.functions.strength import parse_ingredients
from dosekin.operators.backoff import BackoffModel
from dosekin.operators.keyed import lookup
from dosekin.operators.limits import final_limits
from dosekin.operators.releases import CODE, TEXT_COLUMNS
from dosekin.operators.timeline import Calendar
from dosekin.sources.workspace import materialize

# One in this many products is held out of training so that accuracy is measured on unseen products.
HOLDOUT_MODULUS = 5

DOSE_FORM_CONTEXTS = (
    ("form", "route", "container"),
    ("form", "container"),
    ("form", "route"),
    ("route", "container", "per_unit"),
    ("form",),
    ("route",),
    (),
)

CODE_CONTEXTS = (
    ("description",),
    ("names", "exact_strength", "fill", "form", "presentation"),
    ("names", "close_strength", "fill", "presentation"),
    ("names", "rough_strength", "fill", "presentation"),
    ("names", "close_strength", "fill"),
    ("names", "close_strength", "form"),
    ("names", "rough_strength"),
    ("brand", "close_strength", "fill", "form"),
    ("names",),
)

# Candidate damping factors: the fraction of a code's historical trend applied in the forecast.
DAMPING_FACTORS = tuple(tenths / 10 for tenths in range(11))


def learn_dose_forms(listings: DataFrame, dose_forms: DataFrame) -> DataFrame:
    """Predict dose forms for held-out and unlabelled listings from directory fields.

    ``listings`` must include ``rxcui``, which is used to look up the ``label`` in ``dose_forms``.
    """
    features = (
        "form",
        "route",
        "container",
        F.regexp_extract("unit", r"/[\d.]*(\w*)", 1).alias("per_unit"),
    )
    in_training = F.isnotnull("dose_form") & (
        F.col("product_row") % HOLDOUT_MODULUS != 0
    )
    dataset = (
        lookup(listings, dose_forms, ["rxcui"])
        .select(
            "ndc",
            F.col("dose_form").alias("label"),
            in_training.alias("in_training"),
            *features,
        )
        .transform(materialize, "form_features")
    )
    model = BackoffModel.fit(dataset.filter("in_training"), "label", DOSE_FORM_CONTEXTS)
    predictions = model.predict(
        dataset.filter("NOT in_training"), "ndc", "predicted_form"
    )
    return predictions.select("ndc", "label", "predicted_form")


def learn_provisional_codes(releases: DataFrame) -> DataFrame:
    """Predict the code of each new package in the latest release using only text features.

    ``scored`` flags rows eligible for evaluation: those with a description and a previously seen class.
    """
    calendar = Calendar.of(releases, "release_date")
    existing_ndcs = (
        releases.filter(~calendar.is_latest())
        .select("ndc", F.lit(False).alias("is_new"))
        .distinct()
    )
    dataset = (
        releases.filter(calendar.is_latest())
        .groupBy("ndc")
        .agg(
            F.min(CODE).alias("actual_code"),
            *(F.min(column).alias(column) for column in TEXT_COLUMNS),
        )
        .join(existing_ndcs, "ndc", "left")
        .fillna({"is_new": True})
        .transform(_extract_code_features)
        .transform(materialize, "code_features")
    )
    training = dataset.filter("NOT is_new AND actual_code IS NOT NULL")
    model = BackoffModel.fit(
        training.dropna(subset="description"), "actual_code", CODE_CONTEXTS
    )
    known_codes = training.select(
        "actual_code", F.lit(True).alias("is_known")
    ).distinct()
    return (
        model.predict(dataset.filter("is_new"), "ndc", "predicted_code")
        .transform(lookup, known_codes, ["actual_code"])
        .selectExpr(
            "ndc",
            "actual_code",
            "predicted_code",
            "description IS NOT NULL AND is_known IS NOT NULL AS scored",
        )
    )


def forecast_payment_limits(postings: DataFrame) -> DataFrame:
    """Forecast each code's payment limit for the latest quarter from earlier quarters.

    A code's trend is its median relative change per quarter, which is robust to one-off jumps. A single
    damping factor is selected across all codes by backtesting on their last known limit.
    """
    calendar = Calendar.of(postings, "effective_date")
    observation = F.struct(
        calendar.step().alias("step"), F.col("payment_limit").alias("limit")
    )
    series = (
        final_limits(postings)
        .filter(is_positive("payment_limit"))
        .groupBy("hcpcs_code")
        .agg(
            F.sort_array(
                F.collect_list(F.when(~calendar.is_latest(), observation))
            ).alias("history"),
            F.max(F.when(calendar.is_latest(), F.col("payment_limit"))).alias(
                "actual_limit"
            ),
        )
        .filter(F.array_size("history") > 0)
        .transform(materialize, "series")
    )
    history = F.col("history")
    last = F.array_max(history)
    log_change = (
        _estimate_trend(history)
        * _select_damping_factor(series)
        * (len(calendar.days) - last["step"])
    )
    return series.select(
        "hcpcs_code",
        last["limit"].alias("last_limit"),
        "actual_limit",
        (last["limit"] * F.exp(log_change)).alias("predicted_limit"),
    ).withColumn(
        "predicted_limit",
        F.when(is_positive("predicted_limit"), F.col("predicted_limit")).otherwise(
            F.col("last_limit")
        ),
    )


def _extract_code_features(packages: DataFrame) -> DataFrame:
    precisions = {"exact_strength": 4, "close_strength": 2, "rough_strength": 1}
    return (
        packages.withColumns(
            {
                "description": F.upper("description"),
                "parsed": parse_ingredients("strength", "measure"),
            }
        )
        .withColumn("features", text_features("description"))
        .select(
            *packages.columns,
            "features.*",
            *(
                concentrations("parsed", digits).alias(name)
                for name, digits in precisions.items()
            ),
        )
    )


def _estimate_trend(history: Column) -> Column:
    """Return the median quarterly change in the log limit, or 0 for fewer than two observations."""
    log_changes = F.zip_with(
        history,
        F.slice(history, 2, F.array_size(history)),
        lambda old, new: (F.log(new["limit"]) - F.log(old["limit"]))
        / (new["step"] - old["step"]),
    )

    def median(sorted_values: Column) -> Column:
        midpoint = (F.array_size(sorted_values) - 1) / 2
        return (
            F.get(sorted_values, F.floor(midpoint).cast("int"))
            + F.get(sorted_values, F.ceil(midpoint).cast("int"))
        ) / 2

    return F.coalesce(
        let(F.sort_array(F.array_compact(log_changes)), median), F.lit(0.0)
    )


def _select_damping_factor(series: DataFrame) -> float:
    """Select the damping factor with the lowest mean absolute log error on the codes' last known limits."""
    history = F.col("history")
    training_history = F.slice(history, 1, F.array_size(history) - 1)
    previous = F.array_max(training_history)
    last = F.array_max(history)
    backtest = series.filter(F.array_size(history) > 2).select(
        (_estimate_trend(training_history) * (last["step"] - previous["step"])).alias(
            "expected"
        ),
        (F.log(last["limit"]) - F.log(previous["limit"])).alias("seen"),
    )
    errors = backtest.selectExpr(
        *(
            f"round(coalesce(avg(abs(seen - {damping}D * expected)), 0), 9)"
            for damping in DAMPING_FACTORS
        )
    ).first()
    return min(zip(errors, DAMPING_FACTORS))[1]
