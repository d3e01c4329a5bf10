-- uses: staging_checks, dimension_checks, fact_checks
SELECT model, count(*)::INT AS checks,
       count(*) FILTER (status = 'pass')::INT AS passed,
       count(*) FILTER (status = 'warn')::INT AS warned,
       count(*) FILTER (status = 'error')::INT AS errored,
       sum(failures)::BIGINT AS failures,
       CASE WHEN errored > 0 THEN 'error' WHEN warned > 0 THEN 'warn' ELSE 'pass' END AS status
FROM (FROM staging_checks UNION ALL FROM dimension_checks UNION ALL FROM fact_checks)
GROUP BY model
