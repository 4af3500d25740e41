"""Load manually maintained price lists from CSV files, each replacing the previous version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlane.schemas import CITY_PRICES, COMMODITY_PRICES, MARKETS
from coldlane.sources.dataset import read_table
from coldlane.sources.files import ImportResult, import_csv
from coldlane.sources.paths import SharedPath
from coldlane.sources.tables import replace_table

PRICE_LISTS = {
    "commodity_prices": COMMODITY_PRICES,
    "city_prices": CITY_PRICES,
    "market_price_data": MARKETS,
}


def parse_price_list(records: DataFrame, name: str) -> ImportResult:
    """Parse the price list in `<name>.csv`. The result is empty if the file is missing."""
    columns = PRICE_LISTS[name]
    valid_df, rejected_df = import_csv(
        records.where(F.col("file_name") == f"{name}.csv"), columns
    )
    return ImportResult(valid_df.select(*columns.names), rejected_df)


def load_price_lists(records: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite the three price tables in `folder` and return them by name.

    An existing table is unchanged if its file is missing or has no data rows. Rejected lines
    are written to `rejected_price_lines`.
    """
    spark, tables = records.sparkSession, {}
    prices_df = records.where(
        F.col("file_name").isin([f"{name}.csv" for name in PRICE_LISTS])
    )
    input_files = {
        file_name for (file_name,) in prices_df.select("file_name").distinct().collect()
    }
    for name, columns in PRICE_LISTS.items():
        path = f"{folder}/{name}.parquet"
        if f"{name}.csv" in input_files or not SharedPath(spark, path).exists():
            valid_df, rejected_df = parse_price_list(records, name)
            replace_table(
                rejected_df, f"{folder}/rejected_price_lines/price_list={name}"
            )
            replace_table(valid_df, path)
        tables[name] = read_table(spark, path, columns)
    return tables
