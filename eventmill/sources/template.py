"""Read and write the export template, a ``;``-delimited file whose header lists the standard export columns."""

from pyspark.sql import DataFrame, SparkSession

from eventmill.functions.encoders import PATH_PREFIX


def write_template(template_lines: DataFrame, folder: str) -> None:
    """Write the small template as a single file in a new folder, ordered by ``line_id``."""
    sorted_lines = template_lines.coalesce(1).sortWithinPartitions("line_id")
    sorted_lines.select("line_text").write.text(folder)


def read_standard_paths(spark: SparkSession, template_path: str) -> list[str]:
    """Return the sorted, distinct ``path_`` column names from the template header."""
    # Read the header as a data row, because Spark would add numeric suffixes to duplicate column names.
    header = spark.read.csv(template_path, sep=";").first() or ()
    return sorted({name for name in header if name and name.startswith(PATH_PREFIX)})


STANDARD_PATHS_SQL = """
SELECT DISTINCT path
FROM (SELECT unnest(string_split(arg_min(line_text, line_id), ';')) AS path FROM template_lines)
WHERE starts_with(path, 'path_')
"""
