"""Small input tables built inside tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from groupcast.sources.tables import SCHEMAS

BASE_KEYS = {
    "PnL_Group": "Consumer",
    "PnL_Category": "Security",
    "PnL_Line": "A",
    "PnL_Subline": "Core",
    "Product_Period": "Year",
    "Expirations": "Repeat",
    "NumberOfPeriods": 1,
    "Company": "LE-1",
    "Customer_Type": "Retail",
    "finregion_2016": "AMER",
}


def feed_rows(spark, lines: list[dict]):
    """Feed lines; each dict overrides the base keys and gives month, units and flags."""
    rows = []
    for i, line in enumerate(lines):
        row = dict(BASE_KEYS)
        row.update(
            record_id=line.get("record_id", i + 1),
            Renewal_Month=line["month"],
            expiration_units=line.get("exp"),
            renewal_units=line.get("ren"),
            IsPrimaryProduct=line.get("primary", 1),
            isFreeRevenue=line.get("free", 0),
            free_trial_flag=line.get("trial", 0),
            loaded_at=line.get("loaded_at", dt.datetime(2024, 4, 2)),
        )
        for key, value in line.items():
            if key in BASE_KEYS:
                row[key] = value
        rows.append(row)
    schema = SCHEMAS["renewal_records"]
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def month(year: int, m: int) -> dt.date:
    return dt.date(year, m, 1)
