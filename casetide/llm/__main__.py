from casetide.cli import main
from casetide.llm import jobs

if __name__ == "__main__":
    main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__},
        program="casetide.llm",
    )
