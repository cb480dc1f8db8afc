SELECT series_id, "index", anglez_nancounter FROM validity
