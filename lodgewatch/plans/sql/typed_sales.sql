-- Sales with the date text parsed to an instant (UTC); other layouts give null.
select
    sale_id,
    nullif(parcel_number, '') as parcel_number,
    case
        when regexp_full_match(sale_date, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}')
            then try_strptime(sale_date || '00', '%Y/%m/%d %H:%M:%S%z')
        when regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            then try_strptime(sale_date || ' 00:00:00+0000', '%Y-%m-%d %H:%M:%S%z')
    end as sale_date,
    sale_amount,
    nullif(street_number, '') as street_number,
    nullif(street_name, '') as street_name
from parcel_sales
