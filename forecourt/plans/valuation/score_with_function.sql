-- uses: valuation_requests
SELECT car_id, select_model_id, select_partition_month, unnest(['slow', 'base', 'fast']) AS scenario,
       model_price * pow(1 - unnest([0.10e0, 0.15e0, 0.20e0]),
                         greatest(0, (select_partition_month - select_regdate) / 365)) AS fb
FROM valuation_requests JOIN trim_catalog ON id_che300 = select_model_id
WHERE model_price IS NOT NULL AND select_regdate IS NOT NULL
