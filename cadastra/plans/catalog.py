"""The validation rule catalogue: rule definitions and their bindings.

A binding says for which target kind, moment and (optionally) request type
a rule runs, with which severity and in which order.  Rules with no moment
run whenever their target kind is validated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.sources.registry import open_registry

# Rule bindings of the registry, as (rule id, target kind, moment, request type,
# severity, order of execution).  None means "any".
BINDINGS = [
    ("application-br8-check-has-services", "application", "validate", None, "critical", 260),
    ("application-br7-check-sources-have-documents", "application", "validate", None, "warning", 570),
    ("application-br1-check-required-sources-are-present", "application", "validate", None, "critical", 210),
    ("application-br2-check-title-documents-not-old", "application", "validate", None, "medium", 510),
    ("application-br3-check-properties-are-not-historic", "application", "validate", None, "critical", 180),
    ("application-br4-check-sources-date-not-in-the-future", "application", "validate", None, "warning", 710),
    ("application-br5-check-there-are-front-desk-services", "application", "validate", None, "warning", 740),
    ("application-br6-check-new-title-service-is-needed", "application", "validate", None, "warning", 730),
    ("applicant-name-to-owner-name-check", "application", "validate", None, "warning", 410),
    ("app-current-caveat-and-no-remove-or-vary", "application", "validate", None, "medium", 550),
    ("app-other-app-with-caveat", "application", "validate", None, "medium", 590),
    ("app-title-has-primary-right", "application", "validate", None, "critical", 100),
    ("app-allowable-primary-right-for-new-title", "application", "validate", None, "critical", 10),
    ("application-on-approve-check-services-status", "application", "approve", None, "critical", 270),
    ("application-on-approve-check-services-without-transaction", "application", "approve", None, "critical", 330),
    ("application-on-approve-check-public-display", "application", "approve", None, "critical", 601),
    ("application-on-approve-check-systematic-reg-no-objection", "application", "approve", None, "critical", 600),
    ("application-verifies-identification", "application", "validate", None, "medium", 530),
    ("newtitle-br24-check-rrr-accounted", "application", "validate", None, "critical", 160),
    ("application-for-new-title-has-cancel-property-service", "application", "validate", None, "critical", 1),
    ("application-cancel-property-service-before-new-title", "application", "validate", None, "critical", 390),
    ("application-approve-cancel-old-titles", "application", "approve", None, "critical", 250),
    ("cancel-title-check-rrr-cancelled", "application", "validate", None, "critical", 150),
    ("app-check-title-ref", "application", "validate", None, "medium", 750),
    ("newtitle-br22-check-different-owners", "ba_unit", "current", None, "warning", 680),
    ("ba_unit-spatial_unit-area-comparison", "ba_unit", "current", None, "medium", 490),
    ("ba_unit-has-cadastre-object", "ba_unit", "current", None, "medium", 500),
    ("ba_unit-has-compatible-cadastre-object", "ba_unit", "current", None, "medium", 540),
    ("target-ba_unit-check-if-pending", "ba_unit", "current", None, "critical", 280),
    ("ba_unit-has-a-valid-primary-right", "ba_unit", "current", None, "critical", 20),
    ("bulk-spatial-name-unique", "bulkOperationSpatial", "pending", None, "warning", 440),
    ("bulk-spatial-geom-overlaps-with-existing", "bulkOperationSpatial", "pending", None, "warning", 440),
    ("bulk-spatial-geom-overlaps-with-loading-geom", "bulkOperationSpatial", "pending", None, "warning", 440),
    ("bulk-spatial-geom-not-valid", "bulkOperationSpatial", "pending", None, "warning", 440),
    ("target-parcels-present", "cadastre_object", "pending", None, "warning", 450),
    ("target-parcels-present", "cadastre_object", "current", None, "warning", 440),
    ("target-parcels-check-nopending", "cadastre_object", "pending", None, "critical", 310),
    ("target-parcels-check-nopending", "cadastre_object", "current", None, "critical", 300),
    ("cadastre-redefinition-union-old-new-the-same", "cadastre_object", "current", "redefineCadastre", "warning", 400),
    ("cadastre-redefinition-union-old-new-the-same", "cadastre_object", "pending", "redefineCadastre", "warning", 420),
    ("cadastre-redefinition-target-geometries-dont-overlap", "cadastre_object", "current", "redefineCadastre", "critical", 120),
    ("cadastre-redefinition-target-geometries-dont-overlap", "cadastre_object", "pending", "redefineCadastre", "warning", 430),
    ("survey-points-present", "cadastre_object", "pending", "cadastreChange", "warning", 380),
    ("survey-points-present", "cadastre_object", "current", "cadastreChange", "critical", 70),
    ("target-parcels-check-isapolygon", "cadastre_object", "pending", "cadastreChange", "critical", 90),
    ("target-parcels-check-isapolygon", "cadastre_object", "current", "cadastreChange", "critical", 80),
    ("new-cadastre-objects-present", "cadastre_object", "pending", "cadastreChange", "warning", 370),
    ("new-cadastre-objects-present", "cadastre_object", "current", "cadastreChange", "critical", 50),
    ("target-and-new-union-the-same", "cadastre_object", "pending", "cadastreChange", "warning", 470),
    ("target-and-new-union-the-same", "cadastre_object", "current", "cadastreChange", "warning", 460),
    ("new-cadastre-objects-do-not-overlap", "cadastre_object", "pending", "cadastreChange", "warning", 60),
    ("new-cadastre-objects-do-not-overlap", "cadastre_object", "current", "cadastreChange", "medium", 480),
    ("area-check-percentage-newofficialarea-calculatednewarea", "cadastre_object", "current", "cadastreChange", "warning", 610),
    ("area-check-percentage-newofficialarea-calculatednewarea", "cadastre_object", "pending", "cadastreChange", "warning", 620),
    ("cadastre-object-check-name", "cadastre_object", "current", "cadastreChange", "medium", 600),
    ("cadastre-object-check-name", "cadastre_object", "pending", "cadastreChange", "medium", 660),
    ("area-check-percentage-newareas-oldareas", "cadastre_object", "pending", "cadastreChange", "warning", 640),
    ("area-check-percentage-newareas-oldareas", "cadastre_object", "current", "cadastreChange", "warning", 630),
    ("public-display-check-complete-status", "public_display", None, None, "warning", 1),
    ("public-display-check-baunit-has-co", "public_display", None, None, "warning", 2),
    ("rrr-must-have-parties", "rrr", "current", None, "critical", 110),
    ("rrr-shares-total-check", "rrr", "current", None, "critical", 40),
    ("ba_unit-has-several-mortgages-with-same-rank", "rrr", "current", None, "critical", 170),
    ("ba_unit-has-caveat", "rrr", "current", None, "critical", 30),
    ("rrr-has-pending", "rrr", "current", None, "critical", 290),
    ("application-baunit-has-parcels", "service", "complete", "cadastreChange", "critical", 130),
    ("application-baunit-has-parcels", "service", "complete", "redefineCadastre", "critical", 140),
    ("service-on-complete-without-transaction", "service", "complete", None, "critical", 360),
    ("service-check-no-previous-digital-title-service", "service", "complete", "newDigitalTitle", "warning", 720),
    ("baunit-has-multiple-mortgages", "service", "complete", "mortgage", "warning", 670),
    ("mortgage-value-check", "service", "complete", "mortgage", "warning", 700),
    ("mortgage-value-check", "service", "complete", "varyMortgage", "warning", 690),
    ("current-rrr-for-variation-or-cancellation-check", "service", "complete", None, "medium", 11),
    ("current-rrr-for-variation-or-cancellation-check", "service", "complete", None, "medium", 650),
    ("power-of-attorney-service-has-document", "service", "complete", "regnPowerOfAttorney", "critical", 340),
    ("document-supporting-rrr-is-current", "service", "complete", None, "critical", 240),
    ("documents-present", "service", "complete", None, "critical", 200),
    ("power-of-attorney-owner-check", "service", "complete", None, "warning", 580),
    ("required-sources-are-present", "service", "complete", None, "critical", 230),
    ("service-has-person-verification", "service", "complete", None, "critical", 350),
    ("service-title-terminated", "service", "complete", None, "critical", 190),
    ("application-baunit-check-area", "service", None, "cadastreChange", "warning", 520),
    ("source-attach-in-transaction-no-pendings", "source", "pending", None, "critical", 220),
    ("source-attach-in-transaction-allowed-type", "source", "pending", None, "critical", 560),
    ("spatial-unit-group-name-unique", "spatial_unit_group", None, None, "critical", 1),
    ("spatial-unit-group-not-overlap", "spatial_unit_group", None, None, "critical", 2),
    ("spatial-unit-group-inside-other-spatial-unit-group", "spatial_unit_group", None, None, "critical", 2),
]

# Rules whose binding has no moment but are still only run on request.
RUN_ONLY_WHEN_ASKED = ("application-baunit-check-area",)

# Definitions are in force from the catalogue's installation until further notice.
DEFAULT_ACTIVE_FROM = dt.date(2019, 1, 1)
OPEN_END = dt.date(9999, 12, 31)

BINDING_SCHEMA = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("target_code", T.StringType()),
    T.StructField("moment_code", T.StringType()),
    T.StructField("request_type_code", T.StringType()),
    T.StructField("severity_code", T.StringType()),
    T.StructField("order_of_execution", T.IntegerType()),
])


def bindings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BINDINGS, BINDING_SCHEMA)


def definitions(spark: SparkSession, active_from: dt.date = DEFAULT_ACTIVE_FROM) -> DataFrame:
    ids = sorted({b[0] for b in BINDINGS})
    return spark.createDataFrame([(i, active_from, OPEN_END, "sql") for i in ids],
                                 "rule_id string, active_from date, active_until date, technical_type_code string")


def _request_types_in_use(reg) -> DataFrame:
    """Request types the registry offers (status ``c`` in its code list), with
    their default-language display name."""
    from cadastra.functions.text import localized
    return (reg.code_list.filter((F.col("list_name") == "request_type") & (F.col("status") == "c"))
            .select(F.col("code").alias("request_type_code"),
                    localized("display_value", 1).alias("request_type_display"))
            .dropDuplicates(["request_type_code"]))


def _live_bindings(spark: SparkSession, reg) -> DataFrame:
    """Bindings that can fire in this registry: those for any request type, and
    those whose request type is in use."""
    b = bindings(spark)
    types = _request_types_in_use(reg)
    return b.join(F.broadcast(types), "request_type_code", "left").filter(
        F.col("request_type_code").isNull() | F.col("request_type_display").isNotNull())


def rules_in_force(spark: SparkSession, base, as_of: dt.date = dt.date(2026, 6, 30),
                   active_from: dt.date = DEFAULT_ACTIVE_FROM) -> DataFrame:
    """Rule definitions whose validity interval holds ``as_of`` (both ends
    included) and that have a binding that can fire in the registry (its
    request type, if any, is one the code list offers)."""
    reg = open_registry(spark, base)
    d = definitions(spark, active_from)
    live = _live_bindings(spark, reg).select("rule_id").distinct()
    return (d.filter((F.lit(as_of) >= F.col("active_from")) & (F.lit(as_of) <= F.col("active_until")))
            .join(live, "rule_id", "left_semi"))


def rule_catalog_report(spark: SparkSession, base, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Rules in force with their bindings, severities and moments and the
    display name of the request type a binding is limited to, sorted by rule id."""
    reg = open_registry(spark, base)
    return (rules_in_force(spark, reg, as_of).join(_live_bindings(spark, reg), "rule_id", "left")
            .select("rule_id", "active_from", "active_until", "target_code", "moment_code",
                    "request_type_code", "request_type_display", "severity_code", "order_of_execution")
            .orderBy("rule_id", "target_code", "moment_code", "order_of_execution"))
