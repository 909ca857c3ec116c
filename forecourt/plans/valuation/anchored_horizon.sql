-- uses: planned_requests
SELECT * EXCLUDE (anchor), anchor + unnest([-62, -31, 0, 31, 62]) AS select_partition_month
FROM (SELECT *, unnest([DATE '2019-07-02', DATE '2020-07-02']) AS anchor FROM planned_requests)
