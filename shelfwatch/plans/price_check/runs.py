"""Load search runs into a date-partitioned history table created and populated externally."""

from pyspark.sql import DataFrame

from shelfwatch.plans.price_check import flows
from shelfwatch.plans.price_check.adoption import align_to_table_schema
from shelfwatch.sources import sinks, storage
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import unusable
from shelfwatch.sources.tables import Table, open_table


def load_search_runs(
    responses: DataFrame, history: str | Table, outputs: Outputs
) -> int:
    """Load listings from parsed, deduplicated responses into `history` and return the row count.

    The load is idempotent: a run already in the table is replaced. All other runs are preserved,
    and unaffected date partitions are neither read nor rewritten. The table keeps its schema and
    partitioning. It must have the listing history columns and `scrape_date` as its first partition
    column, otherwise `IncompatibleSchemaError` is raised. A failed or rejected load leaves the
    table unchanged. The run log and invalid responses are written to `outputs`.
    """
    table = open_table(outputs.spark, history)

    def write_listings() -> int:
        staged = storage.stage(responses, "searches")
        with outputs.rejecting("listings", unusable(staged)):
            return sinks.replace_runs(
                align_to_table_schema(flows.build_search_listings(staged), table), table
            )

    return outputs.log.run_stage("listings", write_listings)
