SELECT series_id, "index", anglez_nanexist, maybe_not_nan, valid, anglez_valid FROM validity
