SELECT feature,
       count(filled) - count(observed) AS null_count,
       avg(filled) AS current_mean,
       stddev_pop(filled) AS current_deviation,
       (current_mean - feature_mean) / feature_scale AS mean_shift,
       current_deviation / feature_scale AS scale_ratio
FROM segment_model LEFT JOIN {{ feature_values }} USING (feature)
GROUP BY feature, feature_mean, feature_scale
