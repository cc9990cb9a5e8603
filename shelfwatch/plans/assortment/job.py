"""The assortment job: one logged stage that appends to the `category_listings` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.plans.assortment import flows
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import (
    CATEGORY_PAGE,
    FACETS,
    TREE,
    deduplicate_responses,
    unusable,
)
from shelfwatch.sources.schemas import CATEGORY_LISTINGS
from shelfwatch.sources.sinks import rebalance_by_day, replace_days
from shelfwatch.sources.storage import checkpoint, stage
from shelfwatch.sources.tables import Inputs, TableLocation

TABLE = "category_listings"


def get_assortment_outputs(
    spark: SparkSession, folder: TableLocation, as_of: date | None
) -> Outputs:
    """Return outputs with a deterministic load ID for `as_of`, or a new load ID if it is None."""
    if as_of is None:
        return Outputs(spark, folder)
    return Outputs(spark, folder, f"assortment-{as_of}", load_days=[as_of])


def load_assortment(
    inputs: Inputs, outputs: Outputs, as_of: date | None, rules: Rules = DEFAULT_RULES
) -> int:
    """Run one logged attempt of `run_assortment`, overwriting `outputs.load_days` if set."""
    outputs = outputs.audited(rules.audits)

    def load() -> int:
        trees, facets = (
            checkpoint(deduplicate_responses(inputs.parsed(kind, as_of)))
            for kind in (TREE, FACETS)
        )
        pages = stage(inputs.responses(CATEGORY_PAGE, as_of), "pages")
        worklist = flows.plan_page_requests(trees, facets, rules)
        listings, rejects = flows.category_listings(pages, worklist)
        with outputs.rejecting(TABLE, *map(unusable, (trees, facets, pages)), rejects):
            if outputs.load_days is None:
                return outputs.append(TABLE, rebalance_by_day(listings))
            return replace_days(listings, outputs.table(TABLE), days=outputs.load_days)

    return outputs.log.run_stage(TABLE, load)


def run_assortment(
    spark: SparkSession,
    input_folder: TableLocation,
    output_folder: TableLocation,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load one day's runs, or all runs, and return the full output table.

    Loading a day overwrites that day's existing rows. Loading all runs always appends.
    """
    outputs = get_assortment_outputs(spark, output_folder, as_of)
    load_assortment(Inputs(spark, input_folder), outputs, as_of, rules)
    return outputs.read(TABLE, CATEGORY_LISTINGS)
