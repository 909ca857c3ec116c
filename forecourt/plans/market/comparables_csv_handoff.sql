-- uses: comparables
SELECT * REPLACE (
    nullif(car_platform, 'NA') AS car_platform, nullif(brand, 'NA') AS brand, nullif(series, 'NA') AS series,
    nullif(model_name, 'NA') AS model_name, nullif(color, 'NA') AS color, nullif(auto, 'NA') AS auto,
    nullif(location, 'NA') AS location, nullif(province, 'NA') AS province, nullif(regional, 'NA') AS regional)
FROM comparables
