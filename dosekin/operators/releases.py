"""Track catalog releases over time: change logs, validity periods and the cumulative master table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosekin.functions.codes import is_valid_code
from dosekin.functions.ndc import is_valid_ndc
from dosekin.operators.graphs import group_by_shared_keys
from dosekin.operators.keyed import first_per_key, greatest_per_key, lookup
from dosekin.operators.ordered import add_running_total
from dosekin.operators.timeline import (
    Calendar,
    pair_consecutive_states,
    filter_latest_date,
    find_consecutive_runs,
)
from dosekin.sources.workspace import materialize

CODE = "equivalence_code"
TEXT_COLUMNS = ("description", "strength", "measure")

MASTER_SCHEMA = (
    "ndc string, equivalence_code string, supplier string, description string, strength string, "
    "measure string, releases array<date>, merge_number int"
)

# 2^14 registers give a standard error of about 0.8% in 16 KiB.
SKETCH_PRECISION = 14


def get_current_packages(releases: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct coded packages in the latest release, with any additional ``columns``."""
    latest = filter_latest_date(releases, "release_date")
    return latest.filter(F.isnotnull(CODE)).select("ndc", CODE, *columns).distinct()


def diff_codes(old_code: Column, new_code: Column) -> Column:
    """Classify a code change as ``added``, ``deprecated`` or ``recoded``; return null if unchanged."""
    return (
        F.when(old_code.eqNullSafe(new_code), None)
        .when(old_code.isNull(), "added")
        .when(new_code.isNull(), "deprecated")
        .otherwise("recoded")
    )


def diff_descriptions(old: Column, new: Column) -> Column:
    """Return ``redescribed`` if the description changed and the package has a code in either version."""
    is_coded = F.coalesce(old[CODE], new[CODE]).isNotNull()
    return F.when(
        is_coded & ~old["description"].eqNullSafe(new["description"]), "redescribed"
    )


def diff_catalogs(
    old_catalog: DataFrame, new_catalog: DataFrame, *within: str
) -> DataFrame:
    """Compare two catalogs, returning at most one code change and one description change per package.

    ``within`` lists extra join keys for running several independent comparisons at once.
    """

    def deduplicate_by_ndc(catalog: DataFrame, side: str) -> DataFrame:
        row = F.max(F.struct(CODE, *TEXT_COLUMNS)).alias(side)
        return catalog.filter(F.isnotnull("ndc")).groupBy(*within, "ndc").agg(row)

    paired = deduplicate_by_ndc(old_catalog, "old").join(
        deduplicate_by_ndc(new_catalog, "new"), [*within, "ndc"], "full"
    )
    return diff_pairs(paired, *within)


def diff_pairs(paired: DataFrame, *within: str) -> DataFrame:
    """Return the changes between each package's ``old`` and ``new`` entry, either of which may be null."""

    def build_change(change_type: Column, field: str) -> Column:
        return F.struct(
            change_type.alias("change_type"),
            old[field].alias("old_value"),
            new[field].alias("new_value"),
        )

    old, new = F.col("old"), F.col("new")
    changes = F.array(
        build_change(diff_codes(old[CODE], new[CODE]), CODE),
        build_change(diff_descriptions(old, new), "description"),
    )
    return (
        paired.select("*", F.inline(changes))
        .dropna(subset="change_type")
        .withColumn(
            "shown", F.when(F.col("change_type") == "deprecated", old).otherwise(new)
        )
        .select(
            *within,
            "ndc",
            "change_type",
            "old_value",
            "new_value",
            *(f"shown.{name}" for name in TEXT_COLUMNS),
        )
    )


def build_change_log(releases: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the changes in each release of the calendar after the first. A release may have no rows.

    Rows are sorted once, in a window partitioned by package. ``releases`` is scanned several
    times, so materialize it first.
    """
    deduplicated = greatest_per_key(
        releases.select("ndc", "release_date", CODE, *TEXT_COLUMNS),
        "ndc",
        "release_date",
    )
    ndc_window = Window.partitionBy("ndc").orderBy("release_date")
    step = F.col("step")
    old = F.when(
        F.lag("step").over(ndc_window) == step - 1, F.lag("new").over(ndc_window)
    )
    is_removed_next = ~F.lead("step").over(ndc_window).eqNullSafe(step + 1)
    removal = F.struct(
        (step + 1).alias("step"), F.col("new").alias("old"), F.lit(None).alias("new")
    )
    return (
        deduplicated.withColumns(
            {"step": calendar.step(), "new": F.struct(CODE, *TEXT_COLUMNS)}
        )
        .withColumns({"old": old, "leaves": is_removed_next})
        .select(
            "ndc",
            F.inline(
                F.array(
                    F.struct("step", "old", "new"), F.when(F.col("leaves"), removal)
                )
            ),
        )
        .filter(step.between(2, len(calendar.days)))
        .withColumn("release_date", calendar.day(step))
        .transform(diff_pairs, "release_date")
    )


def check_releases(releases: DataFrame) -> DataFrame:
    """Profile each release for duplicates, malformed codes and missing values."""
    is_description_missing = (F.coalesce("description", F.lit("")) == "").alias(
        "undescribed"
    )
    return (
        releases.groupBy("release_date", "ndc", CODE, is_description_missing)
        .count()
        .groupBy("release_date")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_packages"),
            F.count_distinct(CODE).alias("n_classes"),
            F.count_if(~is_valid_ndc(F.col("ndc"))).alias("n_bad_ndcs"),
            F.count_if(F.isnull(CODE)).alias("n_uncoded"),
            F.count_if(~is_valid_code(F.col(CODE))).alias("n_bad_codes"),
            F.count_if("undescribed").alias("n_undescribed"),
        )
    )


def release_churn(releases: DataFrame) -> DataFrame:
    """Count the changes in each release relative to the previous release."""
    calendar = Calendar.of(releases, "release_date")
    states = pair_consecutive_states(
        releases.filter(F.isnotnull(CODE)),
        "ndc",
        F.struct(CODE, "description"),
        calendar,
    )
    old, new = F.get("old", 0), F.get("new", 0)
    description_changed = (
        old.isNotNull() & new.isNotNull() & diff_descriptions(old, new).isNotNull()
    )
    change_types = ("added", "deprecated", "recoded", "kept")
    counts = (
        states.withColumn(
            "kind", F.coalesce(diff_codes(old[CODE], new[CODE]), F.lit("kept"))
        )
        .groupBy("release_date")
        .agg(
            *(
                F.count_if(F.col("kind") == change_type).alias(f"n_{change_type}")
                for change_type in change_types
            ),
            F.count_if(description_changed).alias("n_redescribed"),
        )
    )
    step = F.col("id").cast("int")
    release_pairs = releases.sparkSession.range(
        2, len(calendar.days) + 1, numPartitions=1
    ).select(
        calendar.day(step).alias("release_date"),
        calendar.day(step - 1).alias("previous_release"),
    )
    stability = F.try_divide("n_kept", F.col("n_kept") + F.col("n_recoded"))
    return (
        release_pairs.join(counts, "release_date", "left")
        .fillna(0)
        .withColumn("stability", stability)
    )


def code_history(releases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each package's code. ``valid_to`` is exclusive, or null if current."""
    calendar = Calendar.of(releases, "release_date")
    return find_consecutive_runs(
        releases.filter(F.isnotnull(CODE)), ["ndc", CODE], calendar
    ).selectExpr(
        "ndc",
        "first_day AS valid_from",
        "next_day AS valid_to",
        CODE,
        "n_days AS n_releases",
    )


def class_transitions(releases: DataFrame) -> DataFrame:
    """Classify package transitions between different codes as renames, splits, merges or moves."""
    calendar = Calendar.of(releases, "release_date")
    states = pair_consecutive_states(
        releases.filter(F.isnotnull(CODE)), "ndc", F.col(CODE), calendar
    )
    transitions = states.selectExpr(
        "release_date", "get(old, 0) AS old_code", "get(new, 0) AS new_code"
    )
    flows = materialize(
        transitions.dropna()
        .groupBy(transitions.columns)
        .agg(F.count("*").alias("n_packages")),
        "flows",
    )
    outgoing = flows.groupBy("release_date", "old_code").agg(
        (F.count("*") > 1).alias("divides"), F.sum("n_packages").alias("n_leaving")
    )
    incoming = flows.groupBy("release_date", "new_code").agg(
        (F.count("*") > 1).alias("combines")
    )
    is_split = F.col("divides")
    is_merge = F.col("combines")
    transition_type = (
        F.when(is_split & is_merge, "moved")
        .when(is_split, "split")
        .when(is_merge, "merged")
    )
    return (
        flows.filter("old_code != new_code")
        .transform(lookup, outgoing, ["release_date", "old_code"])
        .transform(lookup, incoming, ["release_date", "new_code"])
        .select(
            "release_date",
            "old_code",
            "new_code",
            transition_type.otherwise("renamed").alias("kind"),
            "n_packages",
            (F.col("n_packages") / F.col("n_leaving")).alias("old_share"),
        )
    )


def sequential_codes(releases: DataFrame) -> DataFrame:
    """Number all codes from 1 in order of first publication, so that numbers never change."""
    calendar = Calendar.of(releases, "release_date")
    codes = (
        releases.filter(F.isnotnull(CODE))
        .groupBy(CODE)
        .agg(
            F.min("release_date").alias("first_release"),
            F.bool_or(calendar.is_latest()).alias("is_current"),
            F.lit(1).alias("one"),
        )
    )
    return add_running_total(codes, [], ["first_release", CODE], "one").selectExpr(
        CODE, "total_before + 1 AS numeric_code", "first_release", "is_current"
    )


def code_lineage(releases: DataFrame) -> DataFrame:
    """Group codes into connected components, linking codes assigned to the same package over time."""
    return group_by_shared_keys(
        releases.filter(F.isnotnull(CODE)), member=CODE, key="ndc"
    ).withColumnsRenamed(
        {"root": "lineage_code", "n_members": "n_codes", "n_keys": "n_packages"}
    )


def approx_catalog_growth(releases: DataFrame) -> DataFrame:
    """Estimate per-release and cumulative distinct counts of packages and classes in one scan.

    Only one mergeable HLL sketch per release and task is shuffled, and the window processes one row per release.
    """
    metric_columns = {"packages": "ndc", "classes": CODE}
    sketches = releases.groupBy("release_date").agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(column, SKETCH_PRECISION).alias(name)
            for name, column in metric_columns.items()
        ),
    )
    cumulative_window = Window.orderBy("release_date")
    return sketches.select(
        "release_date",
        "n_rows",
        *(F.hll_sketch_estimate(name).alias(f"est_{name}") for name in metric_columns),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"est_{name}_to_date"
            )
            for name in metric_columns
        ),
    )


def build_master_entries(release: DataFrame, merge_number: int) -> DataFrame:
    """Convert release rows to the master table schema."""
    entries = release.select(
        "ndc",
        CODE,
        "supplier",
        *TEXT_COLUMNS,
        F.array("release_date").alias("releases"),
    )
    return entries.withColumn("merge_number", F.lit(merge_number))


def merge_master_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one row per package, with its latest values and all releases it appeared in.

    Storing the set of releases rather than a count makes the merge safe for replayed or out-of-order releases.
    Ties within a release are broken by the highest ``merge_number``.
    """
    all_releases = F.sort_array(F.array_distinct(F.flatten(F.collect_set("releases"))))
    latest_first = F.struct(
        -F.unix_date(F.array_max("releases")), -F.coalesce("merge_number", F.lit(0))
    )
    return first_per_key(entries, ["ndc"], latest_first, releases=all_releases)


def build_master_view(entries: DataFrame) -> DataFrame:
    """Build the user-facing view of the master table. Withdrawn packages are flagged, not deleted."""
    last_release = F.array_max("releases")
    return entries.select(
        "*",
        F.array_min("releases").alias("first_release"),
        last_release.alias("last_release"),
        F.array_size("releases").cast("bigint").alias("n_releases"),
        (last_release == entries.agg(F.max(last_release)).scalar()).alias("is_current"),
    ).drop("releases", "merge_number")
