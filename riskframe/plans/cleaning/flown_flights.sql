-- Each flown, labelled flight once, with its key and date.
SELECT
    concat_ws('|', fl_date, op_carrier, op_carrier_fl_num, origin, crs_dep_time) AS flight_key,
    try_cast(nullif(regexp_extract(fl_date, '^\d{4}-\d\d-\d\d'), '') AS DATE) AS flight_date,
    *
FROM (SELECT DISTINCT * FROM flights WHERE dep_del15 IN (0, 1) AND cancelled <> 1)
