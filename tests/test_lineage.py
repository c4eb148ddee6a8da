from decimal import Decimal

from storeledger.plans import jobs
from tests.fixtures import SALES_COLUMNS, UNIT_COLUMNS, frame

COLUMNS = ("transaction_id string, transaction_date date, customer_id string, product_id string, "
           "store_id string, quantity int, total_price decimal(27,10), file_name string")


def test_current_versions_are_the_merged_sales(spark, test_data_dir):
    source = f"{test_data_dir}/odd"
    current = jobs.sales_line_history(spark, source).where("valid_to is null")
    merged = jobs.merge_sales_restatements(spark, source).where(
        "transaction_id is not null and product_id is not null")
    assert current.selectExpr("sum(lines)", "sum(quantity)", "sum(total_price)").head() == \
        merged.selectExpr("count(*)", "sum(quantity)", "sum(total_price)").head()
