SELECT CASE WHEN y <> '0000' AND left(t, 2) < '24' AND substr(t, 7, 2) < '60'
            THEN try_cast(concat(y, '-', m, '-', d, ' ', coalesce(nullif(t, ''), '00:00')) AS TIMESTAMP) END
FROM (
    SELECT iso.y || rfc.y AS y,
           iso.d || rfc.d AS d,
           iso.t || rfc.t AS t,
           coalesce(month(try_strptime(rfc.m, '%b'))::VARCHAR, iso.m) AS m
    FROM (
        SELECT regexp_extract(ARGUMENT,
                   '(?i)^ *(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)'
                   || ' *(?:Z|UT|[A-Z]{3,4}|[+-]\d\d:?\d\d)?)? *$', ['y', 'm', 'd', 't']) AS iso,
               regexp_extract(ARGUMENT,
                   '(?i)^ *(?:[A-Z]{3}, +)?(\d\d?) +([A-Z]{3}) +(\d{4}) +(\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)'
                   || ' *(?:Z|UT|[A-Z]{3,4}|[+-]\d\d:?\d\d)? *$', ['d', 'm', 'y', 't']) AS rfc
    )
)
