FROM (VALUES ('0-38', '-inf'::FLOAT, 38), ('38-60', 38, 60), ('60-90', 60, 90))
    AS bands(area_category, above, up_to)
