-- Permit addresses held by two or more rows after trimming spaces and upper-casing.
select
    upper(trim(street_number)) as norm_street_number,
    upper(trim(coalesce(street_name, ''))) as norm_street_name,
    count(*) as rows,
    count(distinct (street_number, street_name)) as spellings
from permits
group by 1, 2
having count(*) >= 2
