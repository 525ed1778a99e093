"""Declared schemas of the bronze documents and the typed raw tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


JOB_DOCUMENT_SCHEMA = T.StructType([
    _f("doc_id", S, False),
    _f("data", T.StructType([
        _f("id", S), _f("title", S),
        _f("company", T.StructType([_f("display_name", S)])),
        _f("location", T.StructType([_f("display_name", S), _f("area", T.ArrayType(S))])),
        _f("description", S), _f("redirect_url", S), _f("created", S),
        _f("category", T.StructType([_f("label", S), _f("tag", S)])),
        _f("latitude", D), _f("longitude", D), _f("salary_is_predicted", S),
        _f("salary_min", D), _f("salary_max", D), _f("currency", S),
        _f("contract_type", S), _f("contract_time", S),
    ])),
    _f("metadata", T.StructType([
        _f("collected_at", S), _f("query", S), _f("category", S), _f("count", I), _f("source", S),
    ])),
    _f("inserted_at", TS), _f("layer", S),
])

SKILL_DOCUMENT_SCHEMA = T.StructType([
    _f("doc_id", S, False),
    _f("data", T.StructType([_f("id", S), _f("name", S), _f("category", S), _f("description", S)])),
    _f("metadata", T.StructType([_f("collected_at", S), _f("source", S), _f("query", S)])),
    _f("inserted_at", TS), _f("layer", S),
])

RESUME_UPLOAD_SCHEMA = T.StructType([
    _f("resume_id", S, False), _f("user_id", S), _f("raw_text", S), _f("file_name", S),
    _f("file_size", L), _f("uploaded_at", TS), _f("processing_status", S),
])

LIVE_POSTING_SCHEMA = T.StructType([
    _f("source", S), _f("source_id", S), _f("title", S), _f("company", S), _f("location", S),
    _f("salary_min", L), _f("salary_max", L), _f("currency", S), _f("description", S),
    _f("skills", T.ArrayType(S)), _f("experience_required", S), _f("job_type", S),
    _f("posted_date", TS), _f("ingested_at", TS), _f("is_active", B), _f("url", S),
])

RAW_JOBS_SCHEMA = T.StructType([
    _f("job_id", S, False), _f("external_id", S), _f("source", S), _f("title", S), _f("company", S),
    _f("location", S), _f("description", S), _f("requirements", S), _f("salary_min", D), _f("salary_max", D),
    _f("currency", S), _f("category", S), _f("posted_date", TS), _f("scraped_at", TS), _f("url", S),
    _f("employment_type", S), _f("experience_level", S),
])

RAW_SKILLS_SCHEMA = T.StructType([
    _f("skill_id", S, False), _f("external_id", S), _f("skill_name", S), _f("skill_category", S),
    _f("source", S), _f("extracted_at", TS),
])

RAW_RESUMES_SCHEMA = T.StructType([
    _f("resume_id", S, False), _f("user_id", S), _f("raw_text", S), _f("file_name", S),
    _f("file_size", L), _f("uploaded_at", TS), _f("processing_status", S),
])
