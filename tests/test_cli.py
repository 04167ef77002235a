"""End-to-end CLI tests, from input files to reports, using synthetic data."""

import pytest

from starmart import cli
from starmart.tables import DIM_PRODUCT, RAW_CSV_LINES, SALES_FACT
from tests.support import column

EXPORTS = {
    "items.csv": "ProductID,ProductName,Category,Price,Stock\n1,Mesa,Hogar,10,3\n",
    "customers.csv": "CustomerID,FirstName,LastName,Email,Phone,City,Country\n1,Ana,Sol,,,,Norte\n",
    "orders.csv": "OrderID,CustomerID,OrderDate,Status\n10,1,2024-01-05,Shipped\n",
    "order_details.csv": "OrderID,ProductID,Quantity,TotalPrice\n10,1,2,20\n10,1,5,1234.5\n",
}


@pytest.fixture
def starmart(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""

    def run(*args):
        exit_code = cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))
        return exit_code, capsys.readouterr().out

    return run


@pytest.fixture
def exports(tmp_path):
    """Write the CSV exports and return an `@file` argument that points to them."""
    for name, content in EXPORTS.items():
        (tmp_path / name).write_text(content)
    (tmp_path / "csv.args").write_text(
        f"--csv\n{tmp_path}\n--csv-file\nproductos\nitems.csv"
    )
    return f"@{tmp_path / 'csv.args'}"


def test_query_is_listed_and_writes_output(spark, starmart, awkward_shop, tmp_path):
    assert "sales_kpis: Orders, units" in starmart("queries")[1]
    assert (
        starmart("query", "sales_kpis", awkward_shop, "--output", tmp_path / "kpis")[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "kpis")).count() == 1
