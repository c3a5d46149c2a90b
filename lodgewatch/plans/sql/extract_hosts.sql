-- Host of each listing from its most recent detail page.
with d as (
    select distinct detail_id, listing_id, fetched_at, body from detail_pages
), parsed as (
    select detail_id, listing_id, fetched_at,
        coalesce(json_valid(body) and json_type(body, '$.data.presentation.stayProductDetailPage.sections') = 'OBJECT', false) as has_sections,
        case when json_valid(body) then json_extract_string(
            list_filter(json_extract(body, '$.data.presentation.stayProductDetailPage.sections.sbuiData.sectionConfiguration.root.sections[*]'),
                lambda s: json_extract_string(s, '$.sectionId') = 'HOST_OVERVIEW_DEFAULT')[1],
            '$.loggingData.eventData.pdpContext.hostId') end as host_id,
        case when json_valid(body) then json_extract_string(
            list_filter(json_extract(body, '$.data.presentation.stayProductDetailPage.sections.sections[*]'),
                lambda s: json_extract_string(s, '$.sectionId') = 'MEET_YOUR_HOST')[1],
            '$.section.cardData.name') end as host_name
    from d
)
, ranked as (
    select *, row_number() over (partition by listing_id order by fetched_at desc, detail_id desc) as rn from parsed
)
select listing_id, detail_id, fetched_at, host_id, host_name from ranked where rn = 1
