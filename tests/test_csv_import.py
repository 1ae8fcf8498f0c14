"""CSV import: declared types, untouched text, and rejected rows with the column at fault. The rows are made up."""

import datetime as dt

from shoplens.sources.csv_import import import_csv, import_report

HEADER = "order_id,order_date,customer_id,zip,order_status,payment_method,device_type,order_source,loaded_at\n"


def test_orders(spark, tmp_path):
    at = "2021-03-01T10:20:30.123456Z"
    (tmp_path / "o.csv").write_bytes((HEADER + "\n".join([
        f'1,2021-02-28,7,,"de""liv, ered",  card ,"two\r\nlines 🎉","",{at}',
        f"2,2021-02-30,7,10,x,x,x,x,{at}",
        f"3,,7,10,x,x,x,x,{at}",
        f"4,2021-02-01,seven,1.5,x,x,x,x,{at}",
        f"5,2021-2-1,7,10,x,x,x,x,{at}",
        "6,2021-02-01,7",
        f"7,2021-02-01,,,,,,,"]) + "\n").encode())
    accepted, rejected = import_csv(spark, str(tmp_path / "o.csv"), "shop_orders", str(tmp_path / "out"))
    first, last = sorted(accepted.collect())
    assert tuple(first) == (1, dt.date(2021, 2, 28), 7, None, 'de"liv, ered', "  card ", "two\r\nlines 🎉", None,
                            dt.datetime(2021, 3, 1, 10, 20, 30, 123456))
    assert last.order_id == 7 and last[2:] == (None,) * 7
    wrong = {r.original.get("order_id", r.original.get("record")): (r.faults, r.original) for r in rejected.collect()}
    assert {k: f for k, (f, _) in wrong.items()} == {
        "2": ["order_date"], "3": ["order_date"], "4": ["customer_id", "zip"], "5": ["order_date"], "6,2021-02-01,7": []}
    assert wrong["4"][1]["customer_id"] == "seven" and wrong["3"][1]["order_date"] is None
    report = import_report("shop_orders", accepted, rejected).first()
    assert tuple(report) == ("shop_orders", 7, 5, 2, 2 + 7, len("de_liv, ered") + len("  card ") + len("two__lines _"))


def test_table_without_rows(spark, tmp_path):
    (tmp_path / "z.csv").write_text("zip,city,region,district\n")
    report = import_report("zip_areas", *import_csv(spark, str(tmp_path / "z.csv"), "zip_areas", str(tmp_path / "out"))).first()
    assert tuple(report) == ("zip_areas", 0, 0, 0, 0, 0)
