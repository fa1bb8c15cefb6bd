"""Input table schemas and loaders that validate against them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from downrange.runtime import run_concurrently

CORE_FLIGHT_TYPE = (
    "struct<core: string, flight: int, gridfins: boolean, reused: boolean, legs: boolean,"
    " landpad: string, landing_success: boolean, landing_type: string>"
)

# Launch fields used to build the launch table, excluding the id.
LAUNCH_FIELDS = (
    "flight_number bigint, date_utc string, rocket string, launchpad string,"
    f" payloads array<string>, cores array<{CORE_FLIGHT_TYPE}>"
)

SCHEMAS = {
    "launches": (
        f"launch_id string, {LAUNCH_FIELDS}, success boolean,"
        " fairings struct<reused: boolean, recovered: boolean>,"
        " links struct<article: string, patch: struct<small: string, large: string>>,"
        " details string, fetched_at timestamp"
    ),
    "rockets": "id string, name string",
    "launchpads": "id string, name string, longitude double, latitude double",
    "payloads": "id string, name string, mass_kg double, orbit string",
    "cores": "id string, block int, reuse_count int, serial string",
    "api_responses": (
        "response_id bigint, endpoint string, url string, status int, fetched_at timestamp,"
        " body string"
    ),
    "launch_pages": "page_id bigint, url string, revised_at timestamp, html string",
    "edited_pages": "page_id bigint, url string, revised_at timestamp, html string",
    "csv_files": "file_id bigint, batch_id bigint, dataset string, file_no int, content string",
    "site_launches": "row_id bigint, launch_site string, lat double, lon double, class int",
    "map_features": "feature_id bigint, kind string, name string, lat double, lon double",
    "training_rows": (
        "row_id bigint, program_day int, payload_mass double, flights int, block int,"
        " reused_count int, site_lat double, site_lon double, grid_fins boolean, reused boolean,"
        " legs boolean, orbit_low double, orbit_polar double, orbit_transfer double,"
        " orbit_escape double, pad_at_sea double, core_count int, class int"
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def get_declared_schema(name: str, columns: Sequence[str] | None = None) -> StructType:
    """Return the declared schema of table ``name``, optionally restricted to ``columns``."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return StructType([schema[column] for column in columns or schema.names])


def table_path(input_dir: str, name: str) -> str:
    """Return the path of the Parquet file or directory for table ``name``."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table, failing fast if it does not match its declared schema."""
    return validate_schema(
        spark.read.parquet(table_path(input_dir, name)), SCHEMAS[name], name
    )


def load_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Load and validate several input tables concurrently."""
    return run_concurrently(
        spark, [partial(load_table, spark, input_dir, name) for name in names]
    )


def validate_schema(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Check that ``df`` matches ``schema`` and return it. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in StructType.fromDDL(schema):
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            declared = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {declared}")
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, StructType) and isinstance(declared, StructType):
        return all(
            field.name in actual.names
            and _is_compatible_type(actual[field.name].dataType, field.dataType)
            for field in declared
        )
    if isinstance(actual, ArrayType) and isinstance(declared, ArrayType):
        return _is_compatible_type(actual.elementType, declared.elementType)
    return actual == declared
