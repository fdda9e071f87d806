"""Fact table storage, with a single partition layout shared by all writers.

Facts are partitioned by receipt month and load ID. The store also retains each load's receipts,
inventory and weather. This allows new rows to be joined with existing ones, and late-arriving
weather to restate existing facts, without a full rebuild. Directly appended facts, such as those
from a bundle, have no stored inputs; they use `APPEND_LOAD_ID` and are never restated.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crisper.operators.columns import empty_table, select_available, union_tables
from crisper.operators.facts import (
    FACT_COLUMNS,
    LOT_COLUMNS,
    as_fact_groups,
    build_facts,
    build_lots,
    date_dimension,
    fact_groups,
    has_product_join_key,
    has_weather_readings,
    join_lots_to_inventory,
)
from crisper.operators.receipts import with_parsed_date
from crisper.operators.skew import inner_join
from crisper.schemas import READINGS_SCHEMA
from crisper.session import materialize, run_concurrently
from crisper.sources import files
from crisper.sources.store import LOAD_ID, MONTH, Store, distinct_values

log = logging.getLogger(__name__)

FACTS = "fact_inventory"
LOADED_RECEIPTS = "loaded_receipts"
LOADED_LINES = "loaded_lines"
LOADED_WEATHER = "loaded_weather"

PARTITION_COLUMNS = [MONTH, LOAD_ID]
APPEND_LOAD_ID = -1
WEATHER_SCHEMA = {"day": "date", **READINGS_SCHEMA}


class FactTable:
    """Manages a store's fact table and its load history."""

    def __init__(self, store: Store):
        self.store = store
        self._log_path = f"{store.root}/_tables/{FACTS}.loads.json"

    def replace(
        self,
        sales: DataFrame,
        inventory: DataFrame,
        weather: DataFrame | None,
        meanwhile: Callable[
            [DataFrame, DataFrame], object
        ] = lambda sales, inventory: None,
    ) -> None:
        """Overwrite the table with facts built from these inputs, reading each input once.

        While the facts are written, the `meanwhile` callback receives the sales and inventory in
        a form that is cheap to re-read.
        """
        files.write_metadata(self.store.spark, self._log_path, None)
        if not has_product_join_key(sales, inventory):
            self._write(
                build_facts(sales, inventory, weather), APPEND_LOAD_ID, "replace"
            )
            meanwhile(sales, inventory)
            return
        inputs = _select_inputs_to_store(sales, inventory)
        if has_weather_readings(weather):
            inputs[LOADED_WEATHER] = weather.select(*WEATHER_SCHEMA)

        def overwrite_input(table: str) -> None:
            df = inputs[table].withColumn(LOAD_ID, F.lit(0))
            self.store.write_unshuffled(table, df, "replace", [LOAD_ID])

        run_concurrently(
            self.store.spark, *[partial(overwrite_input, table) for table in inputs]
        )
        stored_inputs = [self.store.read(table) for table in inputs]
        run_concurrently(
            self.store.spark,
            lambda: self._write(build_facts(*stored_inputs), 0, "replace"),
            lambda: meanwhile(*stored_inputs[:2]),
        )
        initial_load = {"name": "rebuild", "content": None, "done": True}
        self._save(
            {
                "loads": [initial_load],
                "weather_loads": int(has_weather_readings(weather)),
            }
        )

    def append(self, facts: DataFrame) -> None:
        """Append precomputed facts, which are not joined with any other load."""
        self._write(facts, APPEND_LOAD_ID, "append")

    def add_load(
        self, name: str, fingerprint: str, sales: DataFrame, inventory: DataFrame
    ) -> int:
        """Incrementally load facts from new receipts and inventory, and return the load ID.

        New receipts are joined with all inventory, and existing receipts with new inventory, which
        is equivalent to a full rebuild. A completed load with the same name is skipped, or rejected
        if its `fingerprint` differs. An interrupted load must be retried before any other is added;
        the retry overwrites that load's rows.
        """
        history = self._history(resuming=name)
        loads = history["loads"]
        load_names = [load["name"] for load in loads]
        load_id = load_names.index(name) if name in load_names else len(loads)
        if name not in load_names:
            loads.append({"name": name, "content": fingerprint, "done": False})
        if loads[load_id]["content"] != fingerprint:
            raise ValueError(
                f"load {name} was made from other rows; give these another name"
            )
        if loads[load_id]["done"]:
            log.info("load %s is in the store already", name)
            return load_id

        self._save(history)
        inputs = _select_inputs_to_store(sales, inventory).items()
        run_concurrently(
            self.store.spark,
            *[
                partial(self.store.append_once, table, df, load_id)
                for table, df in inputs
            ],
        )
        lots = self._lots(self.weather())
        all_inventory = self.store.read_loads(LOADED_LINES)
        is_new = F.col(LOAD_ID) == load_id
        facts = union_tables(
            join_lots_to_inventory(lots.filter(is_new), all_inventory),
            join_lots_to_inventory(lots.filter(~is_new), all_inventory.filter(is_new)),
        )
        self.store.append_once(FACTS, _with_month(facts), load_id, MONTH)
        loads[load_id]["done"] = True
        self._save(history)
        return load_id

    def days_changed_by(self, weather: DataFrame) -> list[date]:
        """Return the days in `weather` whose readings differ from the store's in value or count."""
        if not self._history()["weather_loads"]:
            raise ValueError(
                "the stored facts are rated by stock; rebuild them to use weather"
            )
        combined_df = union_tables(
            weather.select(*WEATHER_SCHEMA, F.lit(1).alias("side")).dropna(
                subset="day"
            ),
            self.weather().withColumn("side", F.lit(-1)),
        )
        diff_df = combined_df.groupBy(*WEATHER_SCHEMA).agg(
            (F.sum("side") != 0).alias("differs"), (F.max("side") > 0).alias("is_given")
        )
        is_changed = F.bool_or("differs") & F.bool_or("is_given")
        days_df = diff_df.groupBy("day").agg(is_changed.alias("due"))
        return distinct_values(days_df.filter("due"), "day")

    def restate(self, weather: DataFrame, days: Sequence[date]) -> None:
        """Recompute and overwrite the facts for the given days using the readings in `weather`.

        Only the affected month partitions are read and written. If interrupted, the days are still
        reported as changed, and a retry produces the same facts.
        """
        if not days:
            return
        history = self._history()
        readings = materialize(
            weather.select(*WEATHER_SCHEMA).filter(F.col("day").isin(days))
        )
        is_affected = F.coalesce(F.col("date_received").isin(days), F.lit(False))
        lots = (
            self._lots(readings)
            .filter(is_affected)
            .withColumnRenamed(LOAD_ID, "lot_load")
        )
        joined_df = inner_join(
            self.store.read_loads(LOADED_LINES), lots, ["product_id"]
        )
        joined_df = joined_df.withColumn(LOAD_ID, F.greatest(LOAD_ID, "lot_load"))
        restated_df = _with_month(select_available(joined_df, [*FACT_COLUMNS, LOAD_ID]))
        unchanged_df = self.of_months(days).filter(
            ~is_affected | (F.col(LOAD_ID) == APPEND_LOAD_ID)
        )
        self.store.replace_partitions(
            FACTS, union_tables(unchanged_df, restated_df), MONTH, _month_keys(days)
        )
        self.store.append_once(LOADED_WEATHER, readings, history["weather_loads"])
        self._save({**history, "weather_loads": history["weather_loads"] + 1})

    def of_months(self, days: Sequence[date]) -> DataFrame:
        """Read the facts from the month partitions that contain the given days."""
        self.store.recover(FACTS)
        return self.store.read_partitions(FACTS, MONTH, _month_keys(days))

    def weather(self) -> DataFrame | None:
        """Return the weather readings used by the facts, taken from each day's latest load."""
        if not (
            num_loads := files.read_metadata(self.store.spark, self._log_path)[
                "weather_loads"
            ]
        ):
            return None
        committed_df = self.store.read_loads(LOADED_WEATHER).filter(
            F.col(LOAD_ID) < num_loads
        )
        windowed_df = committed_df.withColumn(
            "last", F.max(LOAD_ID).over(Window.partitionBy("day"))
        )
        return windowed_df.filter(F.col(LOAD_ID) == F.col("last")).select(
            *WEATHER_SCHEMA
        )

    def groups(self) -> DataFrame:
        """Return all fact groups, reading only appended facts and deriving the rest from inputs."""
        derived_groups = fact_groups(
            self._lots(self.weather()), self.store.read(LOADED_LINES)
        )
        appended_facts = self.store.read_loads(FACTS).filter(
            F.col(LOAD_ID) == APPEND_LOAD_ID
        )
        return union_tables(derived_groups, as_fact_groups(appended_facts))

    def paired_dates(self) -> DataFrame:
        """Build the date dimension for the loaded facts from their stored inputs."""
        return date_dimension_from_inputs(
            self.store.read(LOADED_RECEIPTS), self.store.read(LOADED_LINES)
        )

    def start_empty(
        self, sales: DataFrame, inventory: DataFrame, weather: DataFrame | None
    ) -> None:
        """Create an empty fact table if none exists, deriving its schema from the inputs."""
        if not self.store.has(FACTS):
            readings = (
                weather
                if has_weather_readings(weather)
                else empty_table(self.store.spark, WEATHER_SCHEMA)
            )
            self.replace(sales.limit(0), inventory.limit(0), readings)

    def _lots(self, weather: DataFrame | None) -> DataFrame:
        return build_lots(
            self.store.read_loads(LOADED_RECEIPTS), weather, carry=[LOAD_ID]
        )

    def _write(self, facts: DataFrame, load_id: int, mode: str) -> None:
        output_df = _with_month(facts).withColumn(LOAD_ID, F.lit(load_id))
        self.store.write_unshuffled(FACTS, output_df, mode, PARTITION_COLUMNS)

    def _history(self, resuming: str | None = None) -> dict:
        """Read the load history, raising before any write if the table cannot be updated."""
        history = files.read_metadata(self.store.spark, self._log_path)
        if not history or self.store.layout(FACTS) != PARTITION_COLUMNS:
            raise ValueError(
                f"the inputs of {self.store.path(FACTS)} are not in the store"
            )
        last_load = history["loads"][-1]
        completed_names = [load["name"] for load in history["loads"] if load["done"]]
        if not last_load["done"] and resuming not in (
            last_load["name"],
            *completed_names,
        ):
            raise RuntimeError(
                f"load {last_load['name']} was stopped; add it again first"
            )
        return history

    def _save(self, history: Mapping) -> None:
        files.write_metadata(self.store.spark, self._log_path, history)


def date_dimension_from_inputs(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build the date dimension from the fact inputs without computing the many-to-many join."""
    if not has_product_join_key(sales, inventory):
        return date_dimension(build_facts(sales, inventory))
    receipt_dates = select_available(
        with_parsed_date(sales), ["product_id", "date_received"]
    )
    inventory_products = inventory.select("product_id").distinct()
    return date_dimension(
        receipt_dates.distinct().join(inventory_products, "product_id", "left_semi")
    )


def _select_inputs_to_store(
    sales: DataFrame, inventory: DataFrame
) -> dict[str, DataFrame]:
    return {
        LOADED_RECEIPTS: select_available(
            with_parsed_date(sales), ["product_id", *LOT_COLUMNS]
        ),
        LOADED_LINES: select_available(inventory, ["product_id", "units_sold"]),
    }


def _with_month(facts: DataFrame) -> DataFrame:
    """Add the receipt month as a yyyyMM integer (e.g. 202405), or 0 if it is unknown."""
    day = (
        F.col("date_received")
        if "date_received" in facts.columns
        else F.lit(None).cast("date")
    )
    return facts.withColumn(
        MONTH, F.coalesce(100 * F.year(day) + F.month(day), F.lit(0))
    )


def _month_keys(days: Sequence[date]) -> list[int]:
    return sorted({100 * day.year + day.month for day in days})
