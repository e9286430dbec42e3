"""CSV landing folders: values, file names and arrival times survive the read."""

from __future__ import annotations

import datetime as dt
import os

from strata.plans import specs
from strata.sources.landing import read_landing_csv

# Made-up brand lines for the test, with padding, a NULL and a quoted comma.
FILES = {
    "landing/brands/brands_1.csv": ("brand_code,brand_name,category_code\n"
                                    "AC-ME!,  Acme Home ,GROCERY\n,Nameless,\n"),
    "landing/brands/brands_2.csv": 'brand_code,brand_name,category_code\nzeta,"Zeta, Ltd",toy\n',
}


def test_csv_landing_round_trip(spark, scratch_dir):
    for i, (name, text) in enumerate(sorted(FILES.items())):
        path = f"{scratch_dir}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)
        stamp = dt.datetime(2024, 1, 1 + i, tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))
    df = read_landing_csv(spark, f"{scratch_dir}/landing/brands/*.csv", specs.BRANDS.schema,
                          root=scratch_dir)
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert df.columns == ["brand_code", "brand_name", "category_code", "file_name", "landed_at"]
    assert got == sorted([
        ("AC-ME!", "  Acme Home ", "GROCERY", "landing/brands/brands_1.csv", dt.datetime(2024, 1, 1)),
        (None, "Nameless", None, "landing/brands/brands_1.csv", dt.datetime(2024, 1, 1)),
        ("zeta", "Zeta, Ltd", "toy", "landing/brands/brands_2.csv", dt.datetime(2024, 1, 2)),
    ], key=repr)
