"""Shared pieces of the DuckDB statements that state what the trip jobs
return.  Each job module keeps its own statements beside its code; these are
the valid-row filters and per-trip measures they all start from."""

# Month label of a file name: the YYYY-MM after '_tripdata_' in the base name.
MONTH_OF_FILE = r"""regexp_extract({col}, '([^/]*)_tripdata_([0-9]{{4}}-[0-9]{{2}})[^/]*$', 2)"""

VALID_CAB = (
    """
SELECT *, """
    + MONTH_OF_FILE.format(col="source_file")
    + """ AS month,
       coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tolls_amount, 0)
         + CASE WHEN feed = 'green' THEN coalesce(ehail_fee, 0) ELSE 0 END AS receipt,
       (epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0 AS minutes
FROM cab_trips
WHERE (vendorid IS NULL OR vendorid IN (1, 2))
  AND (ratecodeid IS NULL OR ratecodeid BETWEEN 1 AND 6)
  AND (payment_type IS NULL OR payment_type BETWEEN 1 AND 6)
  AND (trip_type IS NULL OR trip_type IN (1, 2))
  AND (store_and_fwd_flag IS NULL OR trim(store_and_fwd_flag) IN ('Y', 'N'))
  AND (pulocationid IS NULL OR pulocationid BETWEEN 1 AND 265)
  AND (dolocationid IS NULL OR dolocationid BETWEEN 1 AND 265)
  AND (passenger_count IS NULL OR passenger_count >= 0)
  AND (trip_distance IS NULL OR trip_distance >= 0)
  AND coalesce(fare_amount, 0) >= 0 AND coalesce(extra, 0) >= 0
  AND coalesce(mta_tax, 0) >= 0 AND coalesce(tolls_amount, 0) >= 0
  AND (tip_amount IS NULL OR tip_amount >= 0)
  AND (ehail_fee IS NULL OR ehail_fee >= 0)
  AND (improvement_surcharge IS NULL OR improvement_surcharge >= 0)
  AND (total_amount IS NULL OR total_amount >= 0)
  AND (congestion_surcharge IS NULL OR congestion_surcharge >= 0)
"""
)

VALID_HIRE = (
    """
SELECT *, """
    + MONTH_OF_FILE.format(col="source_file")
    + """ AS month
FROM hire_trips
WHERE (hvfhs_license_num IS NULL OR regexp_matches(trim(hvfhs_license_num), '^[Hh][Vv][0-9]{4}$'))
  AND (dispatching_base_num IS NULL OR regexp_matches(trim(dispatching_base_num), '^[Bb][0-9]{5}$'))
  AND (pulocationid IS NULL OR pulocationid BETWEEN 1 AND 265)
  AND (dolocationid IS NULL OR dolocationid BETWEEN 1 AND 265)
  AND (sr_flag IS NULL OR sr_flag = 1)
"""
)

VALID_TRIPS = f"""
SELECT feed AS dataset, month, source_file, pickup_datetime, dropoff_datetime, pulocationid, dolocationid
FROM ({VALID_CAB})
UNION ALL
SELECT feed AS dataset, month, source_file, pickup_datetime, dropoff_datetime, pulocationid, dolocationid
FROM ({VALID_HIRE})
"""
