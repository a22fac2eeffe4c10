"""Small hand-built bronze rows for unit tests. All values are made up."""

from __future__ import annotations

import datetime as dt

from tripmart.schemas import BRONZE_COLUMNS, bronze_struct

BASE_PICKUP = dt.datetime(2024, 3, 5, 8, 15, 0)


def trip(**changes) -> dict:
    """A valid base trip: 600 s, 2.5 mi, fare 10, tip 2, total 13.3, zones 1 -> 2."""
    seconds = changes.pop("seconds", 600)
    pickup = changes.pop("pickup", BASE_PICKUP)
    row = {name: None for name, _ in BRONZE_COLUMNS}
    row.update(
        vendorID=1, lpepPickupDatetime=pickup,
        lpepDropoffDatetime=None if pickup is None else pickup + dt.timedelta(seconds=seconds),
        passengerCount=1, tripDistance=2.5, puLocationId="1", doLocationId="2", rateCodeID=1,
        storeAndFwdFlag="N", paymentType=1, fareAmount=10.0, extra=0.5, mtaTax=0.5,
        improvementSurcharge="0.3", tipAmount=2.0, tollsAmount=0.0, ehailFee=None,
        totalAmount=13.3, tripType=1,
    )
    row.update(changes)
    return row


def bronze_df(spark, rows: list[dict]):
    names = [n for n, _ in BRONZE_COLUMNS]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], bronze_struct())


def zones_df(spark, rows: list[tuple]):
    """Raw zone lines (LocationID, Borough, Zone, service_zone), all text."""
    return spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string")


ZONES = [("1", "North", "Alpha", "Core Zone"), ("2", "South", "Beta", "Outer Zone"), (" 3", "South", "Gamma", "Airports")]
