-- The declared columns in order, each written as "name kind", with "?" where it may be null.
-- A number for a kind is the greatest length of a string.
declared_tables (table_name, columns) AS (VALUES
    ('customers', ['customernumber bigint', 'customername 50', 'contactlastname 50',
        'contactfirstname 50', 'phone 50', 'addressline1 50', 'addressline2 50 ?', 'city 50',
        'state 50 ?', 'postalcode 15 ?', 'country 50', 'salesrepemployeenumber bigint ?',
        'creditlimit money ?']),
    ('employees', ['employeenumber bigint', 'lastname 50', 'firstname 50', 'extension 10',
        'email 100', 'officecode 10', 'reportsto bigint ?', 'jobtitle 50']),
    ('offices', ['officecode 10', 'city 50', 'phone 50', 'addressline1 50', 'addressline2 50 ?',
        'state 50 ?', 'country 50', 'postalcode 15', 'territory 10']),
    ('orderdetails', ['ordernumber bigint', 'productcode 15', 'quantityordered int',
        'priceeach money', 'orderlinenumber smallint']),
    ('orders', ['ordernumber bigint', 'orderdate date', 'requireddate date', 'shippeddate date ?',
        'status 15', 'comments text ?', 'customernumber bigint']),
    ('payments', ['customernumber bigint', 'checknumber 50', 'paymentdate date', 'amount money']),
    ('productlines', ['productline 50', 'textdescription 4000 ?', 'htmldescription text ?',
        'image text ?']),
    ('products', ['productcode 15', 'productname 70', 'productline 50', 'productscale 10',
        'productvendor 50', 'productdescription text', 'quantityinstock smallint',
        'buyprice money', 'msrp money'])
),
declared AS (
    SELECT table_name,
           split_part(spec, ' ', 1) AS column_name,
           position::INTEGER AS column_position,
           if(split_part(spec, ' ', 2) SIMILAR TO '[0-9]+', 'text', split_part(spec, ' ', 2)) AS kind,
           TRY_CAST(split_part(spec, ' ', 2) AS INTEGER) AS max_length,
           ends_with(spec, '?') AS nullable
    FROM (SELECT table_name, unnest(columns) AS spec, generate_subscripts(columns, 1) AS position
          FROM declared_tables)
)
