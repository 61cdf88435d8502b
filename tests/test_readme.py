"""The README examples run as written."""

import re
from pathlib import Path

from cupel import Warehouse, settings
from cupel.plans.catalog import JOBS
from tests.deliveries import write_landing_file
from tests.support import assert_rows_equal

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_example_warehouse_loads(spark, tmp_path):
    # Synthetic sales records; the second violates the price rule.
    sales = [
        {"id": n, "price": price, "shop": {"id": 7}}
        for n, price in [(1, "$5"), (2, "$0")]
    ]
    write_landing_file(
        tmp_path / "landing", "sales", [{"sale": sale} for sale in sales]
    )
    namespace = {}
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example.replace("/data/retail", str(tmp_path)), namespace)

    warehouse = Warehouse(spark, namespace["RETAIL"], str(tmp_path))
    (shop,) = warehouse.read("dim_shops").collect()
    assert_rows_equal(warehouse.read("fact_sales"), [(1, 5.0, 7, shop.surrogate_key)])


def test_every_job_is_documented():
    assert set(JOBS) <= set(re.findall(r"`(\w+)`", README))


def test_every_setting_is_documented():
    setting_names = {
        item.name
        for item in vars(settings).values()
        if isinstance(item, settings.Setting)
    }
    assert set(re.findall(r"spark\.cupel\.\w+", README)) == setting_names
