SELECT series_id, "index", sqrt(pow(enmo + 1, 2) / (1 + tan_c * tan_c)) AS axay, tan_c * sqrt(pow(enmo + 1, 2) / (1 + tan_c * tan_c)) AS az FROM slot_stats2
