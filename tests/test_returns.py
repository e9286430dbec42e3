"""Order lines listed for follow-up as likely returns."""

from strata.plans.jobs import net_sales_after_returns
from strata.plans.returns import return_candidates

SCHEMA = ("transaction_id string, seq_no int, transaction_date date, customer_id string, product_id string, "
          "unit_price_currency string, quantity int, gross_amount double, discount_amount bigint, "
          "tax_amount double, net_amount double, net_amount_sgd bigint")


def line(name, gross, tax, net):
    return (name, 1, None, "C1", "P1", "SGD", 1, gross, 0, tax, net, None)


def test_return_candidates(spark):
    own = spark.createDataFrame([line("fine", 10.0, 1.0, 11.0), line("equal", 5.0, 5.0, 0.0),
                                 line("negative", -10.0, -11.0, -21.0), line("unknown", None, None, None)], SCHEMA)
    partner = spark.createDataFrame([line("taxed", 5.0, 6.0, 11.0), line("both", -5.0, 1.0, -4.0)], SCHEMA)
    found = return_candidates({"own": own, "partner": partner})
    rows = {(r.source, r.transaction_id, r.negative_net, r.tax_over_gross) for r in found.collect()}
    assert rows == {("own", "negative", True, False), ("partner", "taxed", False, True), ("partner", "both", True, True)}


def test_net_sales_read_the_stored_fact(spark, data_root):
    """Lines and refunds read one stored fact; rebuilding it for each would shuffle all order items again."""
    files = net_sales_after_returns(spark, f"{data_root}/sf0.001").inputFiles()
    assert any("gld_fact_order_items" in f for f in files) and not any("/order_items.parquet" in f for f in files)
