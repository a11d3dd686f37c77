-- Each employee with themselves and with everyone above them. Needs WITH RECURSIVE.
superiors (member, employeenumber) AS (
    SELECT employeenumber, employeenumber FROM src_employees
    UNION
    SELECT member, reportsto
    FROM superiors JOIN src_employees USING (employeenumber)
    WHERE reportsto IN (SELECT employeenumber FROM src_employees)
)
