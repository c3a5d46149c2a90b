-- Pages that landed after a later crawl's first landing, with how many such crawls.
with c as (select crawl_id, max(crawl_date) as cd, min(landed_at) as fl from search_pages group by 1),
p as (select distinct page_id, crawl_id, landed_at from search_pages)
select p.page_id, p.crawl_id, p.landed_at, count(*) as overtaken_by
from p join c me on me.crawl_id = p.crawl_id
join c o on (o.cd > me.cd or (o.cd = me.cd and o.crawl_id > me.crawl_id)) and o.fl < p.landed_at
group by 1, 2, 3
