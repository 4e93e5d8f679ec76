"""Role-based masking of personally identifiable information (PII).

Masking only affects view output and is not access control. The raw documents are unmasked, so storage permissions
must prevent untrusted roles from reading them.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.masks import MaskingPolicy, mask_date, mask_integer, mask_text

ADMINISTRATOR = "DBA"
ANALYST = "ANALYST"
DEVELOPER = "DEV"
TRUSTED_ROLES = (ADMINISTRATOR, ANALYST)

ROLE_VARIABLE = "system.session.viewer_role"
ROLE_IS_TRUSTED = f"{ROLE_VARIABLE} IN ({', '.join(map(repr, TRUSTED_ROLES))})"

TRIP_POLICIES: dict[str, MaskingPolicy] = {
    "riderid": mask_integer,
    "rider_name": mask_text,
    "dob": mask_date,
    "gender": mask_text,
    "payment_type": mask_text,
    "payment_num": mask_text,
}


def mask_for_role(
    df: DataFrame,
    role: str | Column | None,
    policies: Mapping[str, MaskingPolicy] = TRIP_POLICIES,
    trusted_roles: Collection[str] = TRUSTED_ROLES,
) -> DataFrame:
    """Apply masking policies to `df` unless `role` is trusted. Unknown and null roles are untrusted.

    `role` is a role name or a column, such as a session variable. Apply masking before filters and joins so that
    they also operate on masked values.
    """
    if isinstance(role, str) and role in trusted_roles:
        return df
    is_trusted = F.lit(role).isin(*trusted_roles)
    masked_columns = {}
    for field in df.schema:
        if policy := policies.get(field.name):
            value = F.col(field.name)
            masked_columns[field.name] = F.when(is_trusted, value).otherwise(
                policy(value).cast(field.dataType)
            )
    return df.withColumns(masked_columns)


def switch_role(spark: SparkSession, role: str | None) -> None:
    """Set the session role used by subsequent queries on masked views."""
    spark.sql(f"DECLARE OR REPLACE VARIABLE {ROLE_VARIABLE} STRING")
    spark.sql(f"SET VARIABLE {ROLE_VARIABLE} = :role", {"role": role})


def register_masked_view(
    df: DataFrame, name: str, policies: Mapping[str, MaskingPolicy] = TRIP_POLICIES
) -> None:
    """Register a temp view that is masked according to the active role at query time. Call `switch_role` first.

    SQL views built on it also follow the active role. A DataFrame keeps the role it was created under, even if it
    is later registered as a view, because Spark resolves session variables during query analysis.
    """
    pii_types = {
        field.name: field.dataType for field in df.schema if field.name in policies
    }
    masks = {
        f"masked_{column}": policies[column](F.col(column)).cast(dtype)
        for column, dtype in pii_types.items()
    }
    df.withColumns(masks).createOrReplaceTempView(f"_{name}_for_any_role")
    exprs = [
        (
            f"if({ROLE_IS_TRUSTED}, {column}, masked_{column}) AS {column}"
            if column in pii_types
            else f"`{column}`"
        )
        for column in df.columns
    ]
    df.sparkSession.sql(
        f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT {', '.join(exprs)} FROM _{name}_for_any_role"
    )


def count_unmasked_values(view: DataFrame) -> DataFrame:
    """Return one row with a view's counts of total rows, masked rows and distinct PII values."""
    return view.agg(
        F.count("*").alias("num_rows"),
        F.count_if(F.col("payment_num") == mask_text(F.col("payment_num"))).alias(
            "masked_rows"
        ),
        F.count_distinct("payment_num").alias("distinct_payment_nums"),
        F.count_distinct("dob").alias("distinct_dobs"),
    )
