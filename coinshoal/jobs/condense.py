"""Stage 2: aggregate inputs, outputs and prices to one row per transaction, partitioned by year.

The store records its valuation and time zone, and rejects writes that use different settings.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame

from coinshoal.operators.condense import PUBLISHED, Valuation, condense, aggregate_dated
from coinshoal.operators.excerpts import filter_by_years
from coinshoal.sources.store import Store, Years
from coinshoal.sources.tables import Ledger


def get_stored_valuation(store: Store, expected: Valuation | None = None) -> Valuation:
    """Return the valuation used for a store's transactions. Fails if ``expected`` is given and differs."""
    return Valuation(**store.setting("valuation", expected and asdict(expected)))


def aggregate_years(
    inputs: str,
    outputs: str,
    price_book: DataFrame,
    target: str,
    years: Years = None,
    valuation: Valuation = PUBLISHED,
) -> DataFrame:
    """Aggregate stored inputs and outputs by transaction. Fails if a year already exists in the target."""
    spark = price_book.sparkSession
    sources = Store(spark, inputs), Store(spark, outputs)
    zone = sources[1].setting("zone", sources[0].settings().get("zone", "UTC"))
    store = Store(spark, target, valuation=asdict(valuation), zone=zone)
    years = sources[0].complete_years() if years is None else years
    store.refuse_stored(years)
    for source in sources:
        source.require_complete(years)
    store.add(
        aggregate_dated(
            *(source.read(years) for source in sources), years, price_book, valuation
        ),
        years,
    )
    return store.read(years)


def aggregate_ledger(
    ledger: Ledger,
    price_book: DataFrame,
    target: str,
    years: Years = None,
    valuation: Valuation = PUBLISHED,
    zone: str = "UTC",
) -> DataFrame:
    """Aggregate the ledger directly, like ``aggregate_years`` but without intermediate input and output stores."""
    store = Store(
        price_book.sparkSession, target, valuation=asdict(valuation), zone=zone
    )
    filtered_ledger = ledger if years is None else filter_by_years(ledger, years, zone)
    store.add(condense(filtered_ledger, price_book, valuation, zone), years)
    return store.read(years)
