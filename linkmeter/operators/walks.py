"""Validate recorded SNMP walks and determine where and why each one terminates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.functions import snmp
from linkmeter.functions.columns import is_true
from linkmeter.functions.oids import MIB_2, is_under
from linkmeter.operators.replies import varbind_explode
from linkmeter.operators.skew import join_lookup, with_salted_aggregates
from linkmeter.scratch import materialize

# A first response outside the subtree may just mean that the root is a leaf, so the walk continues.
_SKIP_PAGE = "skip_page"


def _with_root_oid(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and add the normalized root OID from the first page of each walk."""
    deduplicated = pages.dropDuplicates(["walk_id", "request_no", "root_oid"])
    walks = with_salted_aggregates(
        deduplicated,
        ["walk_id"],
        "request_no",
        first=(F.min, F.struct("request_no", "root_oid")),
    )
    raw_root = F.coalesce("first.root_oid", F.lit(""))
    normalized_root = F.regexp_replace(raw_root, r"\A\.?", ".")
    return walks.withColumn(
        "root", F.when(normalized_root == ".", MIB_2).otherwise(normalized_root)
    )


def _validate_pages(pages: DataFrame, check_increasing: bool) -> DataFrame:
    """Validate each page independently, returning its accepted varbinds and its ``stop`` reason, if any.

    ``completes`` is true if the stop shows that the subtree has no more objects.
    """

    def classify_varbind(varbind: Column, pos: Column) -> Column:
        out_of_subtree_reason = (
            F.when((F.col("request_no") == 1) & (pos == 0), _SKIP_PAGE)
            .when(varbind["oid"] == F.col("root"), "leaf")
            .otherwise("left_subtree")
        )
        reason = (
            F.when(varbind["type_tag"].isin(*snmp.EXCEPTIONS), "exception")
            .when(
                ~is_true(is_under(varbind["oid"], F.col("root"))), out_of_subtree_reason
            )
            .when(
                F.lit(check_increasing) & (varbind["oid"] == F.col("request_oid")),
                "not_increasing",
            )
        )
        return F.struct(pos.alias("pos"), reason.alias("reason"))

    page_error = (
        F.when(F.col("varbinds").isNull(), "timeout")
        .when(F.size("varbinds") == 0, "empty")
        .when(F.col("error_status") == snmp.NO_SUCH_NAME, "no_such_name")
    )
    first_cutoff = F.get(
        F.filter(
            F.transform("varbinds", classify_varbind),
            lambda result: result["reason"].isNotNull(),
        ),
        0,
    )
    cutoff = F.when(
        page_error.isNotNull(),
        F.struct(F.lit(0).alias("pos"), page_error.alias("reason")),
    ).otherwise(first_cutoff)
    accepted_count = F.coalesce(
        F.col("cut.pos") + (F.col("cut.reason") == "leaf").cast("int"),
        F.size("varbinds"),
    )
    stop_tag = F.get("varbinds.type_tag", F.col("cut.pos"))
    is_end_of_mib = (F.col("cut.reason") == "exception") & (
        stop_tag == snmp.END_OF_MIB_VIEW
    )
    return (
        _with_root_oid(pages)
        .withColumn("cut", cutoff)
        .select(
            "walk_id",
            "request_no",
            "routerip",
            "root",
            F.nullif("cut.reason", F.lit(_SKIP_PAGE)).alias("stop"),
            is_true(
                F.col("cut.reason").isin("left_subtree", "no_such_name") | is_end_of_mib
            ).alias("completes"),
            F.coalesce(F.slice("varbinds", 1, accepted_count), F.array()).alias(
                "varbinds"
            ),
        )
    )


def walk_validate(pages: DataFrame, check_increasing: bool = True) -> DataFrame:
    """Return each walk's pages up to and including its first stop, keeping only accepted varbinds.

    An agent that returns the requested OID itself would cause an infinite loop, so this stops
    the walk unless ``check_increasing`` is disabled.
    """
    validated_pages = materialize(_validate_pages(pages, check_increasing))
    stop_request = F.when(F.col("stop").isNotNull(), F.col("request_no"))
    with_last_request = with_salted_aggregates(
        validated_pages, ["walk_id"], "request_no", last_request=(F.min, stop_request)
    )
    return with_last_request.filter(
        "last_request is null or request_no <= last_request"
    ).drop("last_request")


def summarize_walks(validated_pages: DataFrame) -> DataFrame:
    """Return the status, page count, accepted varbind count and last OID of each validated walk."""
    accepted_count = F.size("varbinds")
    last_oid = F.try_element_at("varbinds.oid", F.lit(-1))
    return validated_pages.groupBy("walk_id").agg(
        F.coalesce(F.max("stop"), F.lit("unfinished")).alias("status"),
        F.count("*").alias("pages_read"),
        F.sum(accepted_count).alias("accepted"),
        F.max_by(last_oid, F.when(accepted_count > 0, F.col("request_no"))).alias(
            "last_oid"
        ),
    )


def apply_walks(snapshot: DataFrame, validated_pages: DataFrame) -> DataFrame:
    """Merge validated walks into the router snapshot in order, recording the last ``walk_id`` to set each object.

    A complete walk deletes objects under its root that it did not return, so an object is kept unless such a walk
    follows its last update. Each object looks up only its own ancestor OIDs at the depths of the walk roots.
    """
    value = F.struct(*snmp.VALUE_FIELDS).alias("value")
    updates = varbind_explode(validated_pages).select(
        "routerip", "oid", value, "walk_id", "request_no", "pos"
    )
    order = F.struct("walk_id", "request_no", "pos")
    objects = materialize(
        updates.unionByName(
            snapshot.select("routerip", "oid", value), allowMissingColumns=True
        )
        .groupBy("routerip", "oid")
        .agg(F.max_by("value", order).alias("value"), F.max("walk_id").alias("walk_id"))
    )
    complete_walks = (
        validated_pages.filter("completes")
        .groupBy("routerip", "root")
        .agg(F.max("walk_id").alias("swept_by"))
    )
    root_depths = complete_walks.agg(
        F.collect_set(F.size(F.split("root", r"\.")))
    ).scalar()
    ancestors = (
        objects.select("routerip", "oid", "walk_id", root_depths.alias("depths"))
        .select("routerip", "oid", "walk_id", F.explode("depths").alias("depth"))
        .withColumn("root", F.expr("substring_index(oid, '.', depth)"))
        .filter("root != oid")
    )
    stale_objects = join_lookup(
        ancestors, complete_walks, ["routerip", "root"], "oid"
    ).filter("walk_id is null or walk_id < swept_by")
    return objects.join(stale_objects, ["routerip", "oid"], "left_anti").select(
        "routerip", "oid", "value.*", "walk_id"
    )
