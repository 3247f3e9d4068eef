unpivot (select grain, period_label, columns(* exclude (grain, period_label))::double from @core_measures)
on columns(* exclude (grain, period_label)) into name metric value metric_value
