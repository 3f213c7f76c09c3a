"""Declared schemas of the standard output tables, and conforming to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OUTPUT_DDL: dict[str, str] = {
    "patient": "patient_id STRING, race_name STRING, race_category STRING, ethnicity_name STRING, "
               "ethnicity_category STRING, sex_name STRING, sex_category STRING, "
               "birth_date TIMESTAMP_NTZ, death_dttm TIMESTAMP, language_name STRING, "
               "language_category STRING",
    "hospitalization": "patient_id STRING, hospitalization_id STRING, hospitalization_joined_id STRING, "
                       "admission_dttm TIMESTAMP, discharge_dttm TIMESTAMP, age_at_admission BIGINT, "
                       "admission_type_name STRING, admission_type_category STRING, "
                       "discharge_name STRING, discharge_category STRING, zipcode_nine_digit STRING, "
                       "zipcode_five_digit STRING, census_block_code STRING, "
                       "census_block_group_code STRING, census_tract STRING, state_code STRING, "
                       "county_code STRING",
    "adt": "patient_id STRING, hospitalization_id STRING, hospital_id STRING, in_dttm TIMESTAMP, "
           "out_dttm TIMESTAMP, location_name STRING, location_category STRING",
    "vitals": "hospitalization_id STRING, recorded_dttm TIMESTAMP, vital_name STRING, "
              "vital_category STRING, vital_value DOUBLE, meas_site_name STRING",
    "labs": "hospitalization_id STRING, lab_order_dttm TIMESTAMP, lab_collect_dttm TIMESTAMP, "
            "lab_result_dttm TIMESTAMP, lab_order_name STRING, lab_order_category STRING, "
            "lab_name STRING, lab_category STRING, lab_value STRING, lab_value_numeric DOUBLE, "
            "reference_unit STRING, lab_specimen_name STRING, lab_specimen_category STRING, "
            "lab_loinc_code STRING",
    "respiratory_support": "hospitalization_id STRING, recorded_dttm TIMESTAMP, device_name STRING, "
                           "device_category STRING, vent_brand_name STRING, mode_name STRING, "
                           "mode_category STRING, tracheostomy BOOLEAN, fio2_set DOUBLE, "
                           "lpm_set DOUBLE, tidal_volume_set DOUBLE, resp_rate_set DOUBLE, "
                           "pressure_control_set DOUBLE, pressure_support_set DOUBLE, "
                           "flow_rate_set DOUBLE, peak_inspiratory_pressure_set DOUBLE, "
                           "inspiratory_time_set DOUBLE, peep_set DOUBLE, tidal_volume_obs DOUBLE, "
                           "resp_rate_obs DOUBLE, plateau_pressure_obs DOUBLE, "
                           "peak_inspiratory_pressure_obs DOUBLE, peep_obs DOUBLE, "
                           "minute_vent_obs DOUBLE, mean_airway_pressure_obs DOUBLE",
    "crrt_therapy": "hospitalization_id STRING, recorded_dttm TIMESTAMP, crrt_mode_name STRING, "
                    "blood_flow_rate DOUBLE, pre_filter_replacement_fluid_rate DOUBLE, "
                    "post_filter_replacement_fluid_rate DOUBLE, dialysate_flow_rate DOUBLE, "
                    "ultrafiltration_out DOUBLE",
    "medication_admin_continuous": "hospitalization_id STRING, med_order_id STRING, admin_dttm TIMESTAMP, "
                                   "med_name STRING, med_category STRING, med_group STRING, "
                                   "med_route_name STRING, med_route_category STRING, "
                                   "med_dose DOUBLE, med_dose_unit STRING, mar_action_name STRING, "
                                   "mar_action_category STRING",
    "patient_assessments": "hospitalization_id STRING, recorded_dttm TIMESTAMP, assessment_name STRING, "
                           "assessment_category STRING, categorical_value STRING, text_value STRING, "
                           "assessment_group STRING, numerical_value DOUBLE",
    "position": "hospitalization_id STRING, recorded_dttm TIMESTAMP, position_name STRING, "
                "position_category STRING",
}

# Long layout shared by the assessment score jobs.
ASSESSMENT_ROWS_DDL = ("hospitalization_id STRING, recorded_dttm TIMESTAMP, assessment_name STRING, "
                       "assessment_category STRING, numerical_value DOUBLE, categorical_value STRING, "
                       "text_value STRING")

STANDARD_TABLES: tuple[str, ...] = (
    "patient", "hospitalization", "adt", "vitals", "labs", "patient_assessments",
    "respiratory_support", "medication_admin_continuous", "position",
)


def output_schema(name: str) -> StructType:
    return StructType.fromDDL(OUTPUT_DDL[name])


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in order and type; absent ones are typed nulls."""
    schema = StructType.fromDDL(ddl)
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def conform_output(df: DataFrame, table: str) -> DataFrame:
    return conform(df, OUTPUT_DDL[table])


def id_text(col) -> "F.Column":
    """Entity ids are written as text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("long").cast("string")
