-- Display names from raw assessor owner names by the five fixed rewrite rules.
select parcel_id, owner_name as owner_raw, regexp_replace(
        array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace(
                    regexp_replace(
                        regexp_replace(owner_name, '(.+) & .+', '\1', 'g'),
                        '([\p{L}\p{N}_]+), ([\p{L}\p{N}_]+ [\p{L}\p{N}_]{2,}) ([\p{L}\p{N}_]+), ([\p{L}\p{N}_]+ [\p{L}\p{N}_]{2,})', '\1, \2', 'g'),
                    '^([\p{L}\p{N}_]+), ([\p{L}\p{N}_]+( [\p{L}\p{N}_]{2,})?)( [A-Z])?(, JR)?$', '\2 \1'),
                '(\p{L}+|\P{L}+)', 1),
            lambda p: case when regexp_matches(p, '^\p{L}') then upper(p[1]) || lower(p[2:]) else p end), ''),
        ' Llc$', ' LLC') as owner_name from parcels
