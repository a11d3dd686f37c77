-- Each of "cells" read in every way: as a whole number, a double and an instant.
typed_cells AS (
    SELECT *,
           if(is_number, TRY_CAST(trunc(TRY_CAST(bare AS DECIMAL(38, 18))) AS BIGINT), NULL) AS whole,
           if(is_number AND isfinite(TRY_CAST(bare AS DOUBLE)), TRY_CAST(bare AS DOUBLE), NULL) AS number,
           if(is_date, TRY_CAST(bare AS TIMESTAMP), NULL) AS instant
    FROM (SELECT *,
                 trim(text, ' ') AS bare,
                 bare SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS is_number,
                 bare SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
                     AND bare >= '0001' AS is_date
          FROM cells)
)
