SELECT id, coalesce(json_extract_string(response, '$[0].data.name.short_with_opf'), json_extract_string(response, '$[0].data.name.full_with_opf')) AS company_name,
        json_extract_string(response, '$[0].data.address.data.region_with_type') AS region,
        coalesce(json_extract_string(response, '$[0].data.address.data.city_type_full'), json_extract_string(response, '$[0].data.address.data.settlement_type_full')) AS city_or_settlement_type,
        coalesce(json_extract_string(response, '$[0].data.address.data.city_with_type'), json_extract_string(response, '$[0].data.address.data.settlement_with_type')) AS city_or_settlement,
        json_extract_string(response, '$[0].data.address.data.street_with_type') AS street,
        concat_ws(' ', json_extract_string(response, '$[0].data.address.data.house_type'), json_extract_string(response, '$[0].data.address.data.house')) AS house
FROM lookup_log
