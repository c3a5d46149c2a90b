-- Search tiles of every area: n x n cells stepping south and west from the north-east corner.
with cells as (
    select a.*, i, j
    from search_areas a, unnest(range(a.subdivisions)) r1(i), unnest(range(a.subdivisions)) r2(j)
)
select
    area_id,
    cast(i * subdivisions + j as integer) as tile_id,
    ne_lat - (abs(ne_lat - sw_lat) / subdivisions) * i as tile_ne_lat,
    ne_lng - (abs(ne_lng - sw_lng) / subdivisions) * j as tile_ne_lng,
    ne_lat - (abs(ne_lat - sw_lat) / subdivisions) * i - abs(ne_lat - sw_lat) / subdivisions as tile_sw_lat,
    ne_lng - (abs(ne_lng - sw_lng) / subdivisions) * j - abs(ne_lng - sw_lng) / subdivisions as tile_sw_lng
from cells
