WITH RECURSIVE
-- include: analytics/superiors
,
ends AS (
    SELECT employeenumber, if(reportsto IS NULL, 'top', 'missing_manager') AS ending
    FROM src_employees
    WHERE reportsto IS NULL OR reportsto NOT IN (SELECT employeenumber FROM src_employees)
)
SELECT member AS employeenumber, coalesce(max(ending), 'cycle') AS chain_end,
       max(ends.employeenumber) AS top_employeenumber,
       if(count(ending) > 0, count(*) - 1, NULL)::INTEGER AS chain_depth
FROM superiors LEFT JOIN ends USING (employeenumber)
GROUP BY member
